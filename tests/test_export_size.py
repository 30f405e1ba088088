"""Tests for the compressed size of CSV exports."""

import gzip

from fundloom.warehouse.load import export_tables
from fundloom.warehouse.schema import FACT_TRANSACTIONS
from fundloom.warehouse.zones import ProcessedZone, RawZone


def test_export_compresses_better_than_gzip_level_1(spark, awkward_dir, tmp_path):
    export_tables(
        [FACT_TRANSACTIONS],
        RawZone(spark, awkward_dir),
        ProcessedZone(spark, str(tmp_path)),
    )
    parts = [path.read_bytes() for path in tmp_path.rglob("*.csv.gz")]
    baseline_parts = [
        gzip.compress(gzip.decompress(part), compresslevel=1) for part in parts
    ]
    assert sum(map(len, parts)) < 0.9 * sum(map(len, baseline_parts))
