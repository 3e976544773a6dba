"""Synthetic test data and reference implementations for the corpus operator tests."""

import random
import re

from riskframe.llm.tables import SCHEMAS
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Twice the same",
    "Twice the same",
    "ÉCOLE İstanbul ΟΔΟΣ é     \x1c\x00 naïve 😀👩‍👩‍👧 漢字かな、交じり文。",
    "it's  they'll\r\n\n  x\v\fy   <|endoftext|> 1,234.50",
]


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        SCHEMAS["documents"],
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows of a DataFrame, sorted by ``id_col``."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, alphabet="abcdefghijklmnop"):
    """Generate a reproducible text of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def brute_force_components(ids, is_linked):
    """Return (ID, degree, minimum ID in its connected component) per row; ``is_linked`` takes two row indices."""
    indices = range(len(ids))
    neighbours = [
        [other for other in indices if other != row and is_linked(row, other)]
        for row in indices
    ]
    component_ids = {}
    for start in sorted(indices, key=lambda row: (ids[row] is None, ids[row])):
        stack = [start]
        while stack:
            row = stack.pop()
            if row not in component_ids:
                component_ids[row] = ids[start]
                stack += neighbours[row]
    return [(ids[row], len(neighbours[row]), component_ids[row]) for row in indices]


def uses_python_workers(df):
    """Return whether the DataFrame's physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
