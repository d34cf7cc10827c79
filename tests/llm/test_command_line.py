from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from farehouse.llm.__main__ import main
from tests.comparing import rows
from tests.llm.corpora import write_corpus


def test_job_writes_output_and_fails_if_it_already_exists(spark, tmp_path):
    write_corpus(
        tmp_path, {"pages": [(1, "https://example.org", "<nav>Menu</nav><p>Hello")]}
    )
    argv = [
        "page_texts",
        "--data-dir",
        str(tmp_path),
        "--output",
        str(tmp_path / "result"),
    ]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    assert rows(spark.read.parquet(argv[-1])) == [
        (1, "https://example.org", "Hello", 5)
    ]
