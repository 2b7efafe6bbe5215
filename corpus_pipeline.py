"""From raw documents to training tokens: filter, deduplicate twice, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. All but
the last preserve the input columns, whatever their names. Every stage processes the full text,
treats null text as empty, accepts nulls in any other column, and returns an empty DataFrame for
empty input.

    spark-submit corpus_pipeline.py DATASET OUTPUT [--resume]
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rxmirror.files import Folder
from rxmirror.llm import plans
from rxmirror.llm.exact_dedup import drop_exact_duplicates
from rxmirror.llm.simhash import drop_near_duplicates
from rxmirror.scratch import new_temporary_path
from rxmirror.session import get_session


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labelled documents.

    Rows are scored independently, so duplicate rows are either all kept or all dropped.
    """
    return plans.quality_model(spark, sf_dir).keep_good(docs, plans.QUALITY_THRESHOLD)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single row with the smallest id."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources at their target weights, sampling each document 0 to 3 times."""
    return plans.usual_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids, verified by decoding. Duplicates get the same ids."""
    return plans.encode_and_check(docs)


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode_pieces", encode_pieces),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages on the dataset's documents, writing each result as Parquet for the next.

    Each table is written under its stage name in ``output``, or by default in a shared temporary
    directory that lasts until the application ends. A table becomes visible only once complete.
    With ``resume``, stages completed by an interrupted run are skipped; the dataset must not have
    changed since that run.
    """
    output_dir = Folder(spark, output or new_temporary_path(spark))
    metadata = {"dataset": str(sf_dir)}
    docs = plans.documents(spark, sf_dir)
    for name, stage in STAGES:
        table = output_dir.child(name)
        if not table.exists():
            # Any existing downstream table is stale: it was not built from this stage's new output.
            resume = False
            with output_dir.commit(name, metadata) as temp_path:
                stage(spark, docs, sf_dir).write.parquet(temp_path)
        elif not resume or table.note() != metadata:
            raise FileExistsError(f"{table.path} was written by another run")
        docs = spark.read.parquet(table.path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for one table per stage")
    parser.add_argument(
        "--resume", action="store_true", help="go on with a stopped run's output"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.dataset, arguments.output, arguments.resume)
