"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last preserve the input schema, including extra columns. The first stage filters out
null, empty and short texts, and the second removes duplicate rows. Empty input gives empty output.
See the underlying operators for how each stage handles these cases when run on its own.
"""

from pyspark.sql import DataFrame, SparkSession

from taskloom.llm.corpus import read_table
from taskloom.llm.decontamination import drop_contaminated
from taskloom.llm.personal_data import redact_personal_data
from taskloom.llm.quality_rules import filter_by_quality
from taskloom.llm.queries import packing_manifest
from taskloom.llm.simhash import drop_near_duplicates
from taskloom.llm.stages import run_stages


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly stripped documents."""
    return filter_by_quality(docs, host="source")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, without dropping any documents."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack similar documents into 2048-token sequences and return one row per document chunk."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Set `out_dir` to make the run resumable."""
    return run_stages(spark, STAGES, sf_dir, out_dir)
