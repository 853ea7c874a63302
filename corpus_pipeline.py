"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes the session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. Null text is treated as empty, null and duplicate IDs
are allowed, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bridgeflow.llm.corpus import TOKEN_FILES_SETTING, Corpus, round_trip_token_files
from bridgeflow.llm.decontamination import drop_contaminated
from bridgeflow.llm.mixing import plan_mixture
from bridgeflow.llm.simhash import drop_near_duplicates
from bridgeflow.session import build_session
from bridgeflow.sources.scratch import materialize_with_cleanup


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents more likely non-toxic than toxic; text with no words counts as non-toxic."""
    return Corpus(spark, sf_dir).severity_model().drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate cluster; texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count."""
    return plan_mixture(docs).resample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each row's location in them, one per copy of the row."""
    return round_trip_token_files(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_output", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the token files and their listing"
    )
    args = parser.parse_args()
    spark = build_session(settings={TOKEN_FILES_SETTING: f"{args.output}/tokens"})
    run(spark, args.tables).write.parquet(f"{args.output}/listing")


if __name__ == "__main__":
    main()
