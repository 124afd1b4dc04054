"""Chunk, embed and store documents.

Documents are chunked by the recursive splitter, each chunk is embedded, and
the vectors are stored with their text keyed by (doc_id, chunk_no), so a rerun
replaces rather than duplicates.  The default encoder is a hashed bag of words
(MLlib ``RegexTokenizer`` → ``HashingTF`` → L2 ``Normalizer``), which runs in
the JVM; a caller's model can be passed as a function over batches of texts
and then runs in an Arrow-batched iterator pandas UDF, set up once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.storage import lean_queries
from quarry.operators.text import recursive_chunks
from quarry.session import ship_package, work_path
from quarry.sources.tables import Tables

DIMENSIONS = 384


def hashed_embeddings(chunks: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Adds ``embedding``: the L2-normalised hashed word counts of ``text`` as floats."""
    pipe = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=r"(?U)\w+", gaps=False, toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=dimensions),
        Normalizer(inputCol="_tf", outputCol="_v", p=2.0),
    ])
    out = pipe.fit(chunks).transform(chunks)
    return out.withColumn("embedding", vector_to_array("_v", "float32")).drop("_tokens", "_tf", "_v")


def model_embeddings(chunks: DataFrame, make_encoder: Callable[[], Callable[[list[str]], list[list[float]]]]
                     ) -> DataFrame:
    """Adds ``embedding`` from a caller's encoder, built once per task and fed Arrow batches of texts."""
    ship_package(chunks.sparkSession)

    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = make_encoder()
        for texts in batches:
            yield pd.Series(encoder(texts.fillna("").tolist()))

    return chunks.withColumn("embedding", encode("text"))


def chunk_embed_store(documents: DataFrame, store: str, make_encoder=None) -> tuple[DataFrame, DataFrame]:
    """(stored chunks, per-document report) after writing vectors with their text to ``store``."""
    chunks = recursive_chunks(documents).select("doc_id", "chunk_no", "text")
    vectors = hashed_embeddings(chunks) if make_encoder is None else model_embeddings(chunks, make_encoder)
    vectors.write.mode("overwrite").parquet(store)
    stored = vectors.sparkSession.read.parquet(store)
    report = documents.select("doc_id").join(
        stored.groupBy("doc_id").agg(F.count("*").alias("chunks"),
                                     F.sum(F.length("text")).alias("chunk_chars")), "doc_id", "left"
    ).select("doc_id", F.coalesce("chunks", F.lit(0)).alias("chunks"), "chunk_chars")
    return stored, report


def chunk_embed_store_job(spark, root):
    stored, report = chunk_embed_store(Tables(spark, root).documents, work_path(spark, "chunk_vectors"))
    report.write.mode("overwrite").parquet(work_path(spark, "chunk_report"))
    return stored


# --------------------------------------------------------------------------- retrieval and prompts

PROMPT_TEMPLATE = (
    "Use the following pieces of context to answer the question at the end.\n\n"
    "Context:\n{context}\n\nQuestion: {question}\nAnswer:"
)


def rag_prompts(questions: DataFrame, documents: DataFrame, work: str, top: int = 3) -> DataFrame:
    """For each question, its ``top`` nearest chunks (cosine on hashed bags of words, searched exactly) joined in rank order into a context-and-question prompt."""
    from quarry.operators.knn import knn_search

    chunks = recursive_chunks(documents).select("doc_id", "chunk_no", "text")
    chunk_vecs = hashed_embeddings(chunks).withColumn("vec_id", F.monotonically_increasing_id())  # fixed by the write that follows
    with lean_queries(chunks.sparkSession):
        chunk_vecs.write.mode("overwrite").parquet(f"{work}/chunks")
    chunk_vecs = chunks.sparkSession.read.parquet(f"{work}/chunks")
    q = hashed_embeddings(questions.select(F.col("item_id").alias("vec_id"), "text"))
    hits = knn_search(chunk_vecs.select("vec_id", "embedding"), f"{work}/cells", k=top, nlist=32, nprobe=4, exact=True,
                      queries=q.select("vec_id", "embedding"), dim=DIMENSIONS)
    ranked = hits.join(chunk_vecs.select(F.col("vec_id").alias("neighbor_id"), "doc_id", "chunk_no",
                                         F.col("text").alias("chunk")), "neighbor_id")
    context = ranked.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "chunk", "doc_id", "chunk_no"))).alias("ctx"))
    joined = questions.select(F.col("item_id").alias("query_id"), F.col("text").alias("question")).join(
        context, "query_id", "left")
    ctx_text = F.coalesce(F.array_join(F.transform("ctx", lambda c: c["chunk"]), "\n\n"), F.lit(""))
    before, rest = PROMPT_TEMPLATE.split("{context}")
    between, after = rest.split("{question}")
    prompt = F.concat(F.lit(before), ctx_text, F.lit(between), F.coalesce(F.col("question"), F.lit("")), F.lit(after))
    return joined.select(F.col("query_id").alias("item_id"), "question",
                         F.transform("ctx", lambda c: F.struct(c["doc_id"], c["chunk_no"])).alias("sources"),
                         prompt.alias("prompt"))


def rag_prompt_assembly_job(spark, root):
    t = Tables(spark, root)
    return rag_prompts(t.benchmark, t.documents, work_path(spark, "rag"))


# --------------------------------------------------------------------------- batch generation

SUMMARY_TEMPLATE = "Write a concise summary of the following:\n\n{text}\n\nCONCISE SUMMARY:"


def lead_sentence_model():
    """Default generator: an extractive summary made of the text's first sentence (no language model)."""
    import re

    sentence = re.compile(r"(?s)\s*(.+?[.!?])(\s|$)")

    def generate(prompts: list[str], texts: list[str]) -> list[str]:
        out = []
        for t in texts:
            m = sentence.match(t or "")
            out.append(m.group(1) if m else (t or "").strip())
        return out

    return generate


def batch_generation(documents: DataFrame, template: str = SUMMARY_TEMPLATE, make_model=None,
                     model_name: str = "extractive-lead") -> DataFrame:
    """Prompt per document from ``template``, and the caller's model output for it.

    ``make_model()`` is called once per task and returns a function from
    (prompts, texts) batches to generated texts; rows reach it in Arrow batches.
    """
    ship_package(documents.sparkSession)
    factory = make_model or lead_sentence_model

    @F.pandas_udf(T.StringType())
    def generate(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        model = factory()
        for prompts, texts in batches:
            yield pd.Series(model(prompts.tolist(), texts.fillna("").tolist()))

    prompt = F.replace(F.lit(template), F.lit("{text}"), F.coalesce(F.col("text"), F.lit("")))
    rows = documents.filter(F.col("text").isNotNull()).select("doc_id", "text", prompt.alias("prompt"))
    return rows.select("doc_id", "prompt", generate("prompt", "text").alias("output"),
                       F.lit(model_name).alias("model"))


def batch_generation_job(spark, root):
    return batch_generation(Tables(spark, root).documents)
