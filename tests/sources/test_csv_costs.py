"""Test that a CSV load splits each line once, in generated code that the JVM can JIT-compile."""

import re

from tariffloom.sources.csv_lines import CsvLines
from tariffloom.sources.schemas import SCHEMAS
from tests.support.query_plans import get_physical_plan

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000

# Synthetic data; the second line is intentionally malformed.
LINES = '1,S,E1,2021-03-01,1,0.5,,A,2021-03-02 04:00:00,"a,b"\n2,S\n'


def test_lines_are_validated_without_splitting_and_cast_with_codegen(spark, tmp_path):
    (tmp_path / "readings.csv").write_text(LINES)
    lines = CsvLines(spark, str(tmp_path), SCHEMAS["meter_readings"], header=False)
    captured_dfs = []

    def capture(df):
        assert len(df.collect()) == 1
        captured_dfs.append(df)

    lines.load(keep=capture, quarantine=capture)
    malformed_df, loaded_df = captured_dfs
    assert "split(" not in get_physical_plan(malformed_df).split("CollectMetrics")[1]
    for df in (loaded_df, lines.rows()):
        assert "lambdafunction" not in get_physical_plan(df)
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
