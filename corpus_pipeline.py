"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the stage before it kept, and returns those
it keeps with all their columns; the last one returns token ids.  ``run`` writes
every stage's result as Parquet to the session's shared folder and goes on from
there, so a lost executor costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm import byte_bpe, decontamination, exact_dedup, quality, simhash, texts
from riskfold.session import run_id, work_path

#: Documents of lower quality go.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier calls good; it learns from the labelled ones among them."""
    model = quality.train(quality.known_marks(spark, sf_dir), docs)
    return docs.filter(quality.score(model)("text")["score"] >= LEAST_QUALITY)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or any where none has an id."""
    texts.checkpoints(spark)
    choice = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", exact_dedup.digest("text").alias("digest"))
    whole = docs.select(F.struct("*").alias("row"), choice.alias("choice"), "text")
    chosen = simhash.near_duplicates(whole, "choice").select(F.col("component_id").alias("choice")).distinct()
    kept = whole.select("choice", "row").join(chosen, "choice", "left_semi")
    return kept.groupBy("choice").agg(F.first("row").alias("row")).select("row.*")  # rows may repeat both id and text


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item.  The text alone decides, so ids may be null or shared."""
    texts.checkpoints(spark)
    whole = docs.select(F.struct("*").alias("row"), exact_dedup.digest("text").alias("digest"), "text")
    found = decontamination.contamination(whole, texts.benchmark(spark, sf_dir), "digest").filter("n_hit > 0")
    return whole.select("row", "digest").join(found.select("digest"), "digest", "left_anti").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, packed as little-endian 32-bit integers, and whether they decode to its text again."""
    ranks = byte_bpe.default_ranks()
    encoded = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
                          byte_bpe.encode(ranks)("text").alias("encoded"))
    return (encoded.select("doc_id", "bytes", "encoded.n_tokens", "encoded.ids",
                           byte_bpe.decode(ranks)("encoded.ids")["bytes"].alias("decoded"))
            .select("doc_id", "n_tokens", "ids", (F.col("decoded") == F.col("bytes")).alias("round_trip")))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in a folder; the token ids of what is left."""
    docs, folder = texts.documents(spark, sf_dir), work_path(spark, "corpus", run_id())
    for place, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage={place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
