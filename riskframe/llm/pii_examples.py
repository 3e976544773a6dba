"""Generate labelled training spans for the PII tagger from an unannotated corpus.

Corpus passages provide the context, and the regex patterns label any PII they already contain. Synthetic values
are then injected, mostly in formats that the patterns miss, along with hard negatives.
"""

import random
import re
import string

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    pmod,
    regexp_instr,
    sequence,
    substring,
    when,
    xxhash64,
)

from riskframe.llm.batches import vectorize_row_function, with_batch_columns
from riskframe.llm.expressions import SPANS_TYPE
from riskframe.llm.pii_patterns import pattern_spans
from riskframe.llm.span_tagger import Span
from riskframe.llm.tables import downsample

PASSAGE_CHARS = 110

# Templates for synthetic values. "#" is a digit, "N" a number of one to three digits, "H" a group of hexadecimal
# digits, "W" a word and "T" a top-level domain; "@" and "~" are an at sign and a dot, which may be obfuscated.
LAYOUTS = {
    "email": ("W@W~T", "W~W@W~T", "W.N@W#~W~T", "W_W@W~W~T", "WN@W-W~T"),
    "ip": ("N.N.N.N", "N~N~N~N", "H:H:H:H:H:H:H:H", "H:H::H:H"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        *("+# (###) ###-####", "+## ## #### ####", "(###) ###-####", "###-###-####"),
        *("###.###.####", "## ## ## ## ##", "####/#######"),
    ),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_LAYOUTS = (
    *(
        "N",
        "####",
        "#.#.",
        "#.N.#",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "$N.##",
    ),
    *("N,###", "(####)", "N-N", "N%", "[N]", "W#", "@W", "at W", "W.T", '"HHHHHHHHHH"'),
)
OBFUSCATIONS = (
    ("@", "."),
    (" at ", " dot "),
    (" [at] ", " [dot] "),
    ("(at)", "(dot)"),
    ("[at]", "[.]"),
    (" (at) ", "."),
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io")


def generate_labelled_passages(docs: DataFrame, max_passages: int = 6000) -> DataFrame:
    """Generate ``text`` and ``spans`` rows from up to ``max_passages`` sampled documents, one passage per document.

    Each passage is taken from around the document's first digit or "@", if any. For smaller corpora, passages are
    oversampled with different synthetic values. Null and empty texts are skipped.
    """
    seed = xxhash64("text")
    anchor_pos = regexp_instr("text", lit("[0-9@]"))
    random_start = 1 + pmod(seed, greatest(length("text") - PASSAGE_CHARS, lit(1)))
    start = when(
        anchor_pos > 0, greatest(anchor_pos - PASSAGE_CHARS // 3, lit(1))
    ).otherwise(random_start)
    passage = substring("text", start.cast("int"), PASSAGE_CHARS).alias("passage")
    passages = (
        downsample(docs, max_passages)
        .filter(length("text") > 0)
        .select(seed.alias("seed"), passage)
    )
    sample = passages.orderBy("seed").limit(max_passages)
    copy_ids = sequence(
        lit(1), floor(max_passages / count("*").over(Window.partitionBy()))
    )
    oversampled = sample.withColumn("uses", copy_ids).select(
        "passage", "seed", explode("uses").alias("use")
    )
    labelled = with_batch_columns(
        oversampled,
        f"text STRING, spans {SPANS_TYPE}",
        lambda: vectorize_row_function(plant),
        col("passage"),
        xxhash64("seed", "use"),
    )
    return labelled.select("text", "spans")


def plant(passage: str, seed: int) -> tuple[str, list[Span]]:
    """Inject two synthetic PII values and one hard negative between words. Return the text and all its PII spans."""
    rng = random.Random(seed)
    words = re.findall(r"[^\W\d_]{2,12}", passage)
    text, spans = passage, pattern_spans(passage)
    for kind in [*rng.choices(["email", *LAYOUTS], k=2), None]:
        value = _fill_layout(
            rng.choice(LAYOUTS.get(kind, HARD_NEGATIVE_LAYOUTS)),
            words,
            rng,
            disguise=kind is not None,
        )
        boundaries = [match.end() for match in re.finditer(r"^|\s", text)]
        insert_pos = rng.choice(
            [
                pos
                for pos in boundaries
                if not any(start < pos < end for _, start, end in spans)
            ]
        )
        prefix, suffix = rng.choice(
            [("", " "), ("", " "), ("", ". "), ("", ", "), ("(", ") "), ("<", "> ")]
        )
        insertion = prefix + value + suffix
        spans = [
            (
                label,
                *(pos + len(insertion) * (start >= insert_pos) for pos in (start, end)),
            )
            for label, start, end in spans
        ]
        if kind:
            spans.append(
                (kind, insert_pos + len(prefix), insert_pos + len(prefix) + len(value))
            )
        text = text[:insert_pos] + insertion + text[insert_pos:]
    return text, spans


def _fill_layout(
    layout: str, words: list[str], rng: random.Random, disguise: bool
) -> str:
    def sample_word() -> str:
        synthetic_word = "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(3, 8))
        )
        return rng.choice([rng.choice(words or [synthetic_word]), synthetic_word])

    at_sign, dot = rng.choice(OBFUSCATIONS) if disguise else OBFUSCATIONS[0]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 100, 256, 256]))),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": sample_word,
        "T": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "@": lambda: at_sign,
        "~": lambda: dot,
    }
    return "".join(
        generators[char]() if char in generators else char for char in layout
    )
