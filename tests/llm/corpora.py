"""Small test corpora. All text, including the malformed samples, is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.spreading import BROADCAST_THRESHOLD_KEY
from tests.builders import make_df, write
from tests.comparing import session_setting

_COMMON_WORDS = "the of and to in is that it with for".split()


def generate_prose(seed: int, num_words: int = 60) -> str:
    """Generate synthetic text in which about a third of the words are English stop words."""
    rng = Random(seed)

    def generate_word() -> str:
        pseudoword = "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return (
            rng.choice(_COMMON_WORDS)
            if rng.random() < 0.35
            else pseudoword + rng.choice([""] * 8 + [".", ","])
        )

    return " ".join(generate_word() for _ in range(num_words))


LONG_TEXT = generate_prose(0, 60_000)

# Covers null, empty, whitespace-only and very long text, null and duplicate IDs, and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Ünïcödé İ ΣΑΣ 🚕\x00  end"),
    (5, LONG_TEXT),
    (6, generate_prose(6)),
    (6, generate_prose(6)),
    (7, generate_prose(7)),
    (7, generate_prose(8)),
    (None, generate_prose(9)),
    (None, None),
]

# Column names that the operators use internally, plus some that require quoting.
COLLIDING_COLUMN_NAMES = """a.b a`b block chat copies count doc entry fingerprint group_size keep_id kept label leader n_hit
    order part phrase place position rank row salt score shard slot spans start statistics term text_hash text_sha256
    token_ids winner words""".split()

_SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string", "lang": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def write_corpus(
    output_dir: Path,
    tables: Mapping[str, list[tuple]],
    extra_columns: Sequence[str] = (),
) -> Path:
    """Write all five tables as Parquet. Omitted tables are empty, and each extra column is filled with its name."""
    for name, schema in _SCHEMAS.items():
        records = [(*row, *extra_columns) for row in tables.get(name, [])]
        write(
            output_dir / f"{name}.parquet",
            records,
            {**schema, **dict.fromkeys(extra_columns, "string")},
        )
    return output_dir


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, records, {"doc_id": "bigint", "text": "string"})


def make_benchmark_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, records, _SCHEMAS["benchmark"])


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort records in the same order as `comparing.rows`."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def broadcasts(spark: SparkSession, allowed: bool) -> Iterator[None]:
    """Temporarily enable or disable broadcasts. Disabling them makes small tables use the large-corpus code paths."""
    threshold = "10000000" if allowed else "-1"
    spark.conf.set(BROADCAST_THRESHOLD_KEY, threshold)
    try:
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
            yield
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def disable_partition_coalescing(spark: SparkSession) -> AbstractContextManager:
    """Prevent AQE from coalescing a small table's shuffle partitions into one."""
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
