"""Tests for ledger loads into directories and an in-process database, and for daily ledger reports."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from riskframe.queries.monitoring import source_metrics_job
from riskframe.sources.tables import read_table
from tests.support import add_input_file

NOW = datetime(2025, 4, 28)


def test_source_metrics_job_fails_on_missing_source(spark, tmp_path):
    add_input_file(tmp_path, "card_transactions", [])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        source_metrics_job(spark, str(tmp_path))
