"""Ready-made jobs over the tables of a corpus folder: (spark, base_dir) -> DataFrame.

``documents`` holds the texts, ``labels`` judgements of some of them, ``pages``
raw web pages and ``embeddings`` vectors.  Each job runs one operator over a
whole table and returns the operator's result, with texts and token ids given
by their lengths and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.llm import bpe, hamming, importance, licenses, mixing, ngram_join, quality_rules, sharding, toxicity, url_rules, warc
from portcullis.llm.labelled import label_documents
from portcullis.operators.iterate import materialize
from portcullis.session import work_dir


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer file; the folder is TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rates and copies of documents in a mix that favours small languages."""
    mixed = mixing.mix_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
    return mixed.select("doc_id", "n_tokens", "posterior", "rate", "copies")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back."""
    archives = warc.write_archives(table(spark, base_dir, "pages"), work_dir(spark, "warc"))
    return warc.read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles are three quarters alike."""
    return ngram_join.near_duplicates(table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them, by a hash of the id, never lend their labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").where(~held_out)
    known = label_documents(docs, labels, F.col("toxic").cast("int"))
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(known, docs, label="_label"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents uniformly into 16 shards of equal row counts."""
    dealt = sharding.shuffle_into_shards(table(spark, base_dir, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.order_templates(docs))
    base, blocks = F.col("licenses.base_labels"), F.col("licenses.blocks")
    labels = F.array_distinct(F.concat(base, F.transform(blocks, lambda b: b.label)))
    best = F.aggregate(blocks, F.lit(0.0), lambda most, b: F.greatest(most, b.containment))
    return found.select("doc_id", *(f"licenses.{name}" for name in ("n_words", "n_base", "first_word", "last_word")),
                        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(labels), ",").alias("labels"),
                        F.when(F.size(base) > 0, 1.0).otherwise(best).alias("score"), blocks.alias("blocks"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger of quality rules for all documents, and the current policy's verdict."""
    rows = quality_rules.ledger(table(spark, base_dir, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", quality_rules.fails(1).alias("base_failed"),
                       (~quality_rules.fails(2)).alias("kept"), "failures")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, decode the ids again, and return lengths and digests."""
    definition = vocabulary()
    ids = table(spark, base_dir, "documents").select("doc_id", bpe.encode_text(F.col("text"), definition).alias("ids"))
    return (ids.withColumn("decoded", bpe.decode_ids(F.col("ids"), definition))
            .select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def target_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resample all documents towards those judged good."""
    chosen = importance.resample(table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "labels"))
    return chosen.select("doc_id", "log_weight", "noisy_weight", "kept")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth vector, among all vectors."""
    codes = materialize(table(spark, base_dir, "embeddings").select("vec_id", hamming.sign_code(F.col("embedding")).alias("code")), "codes")
    return hamming.nearest_codes(codes, codes.where("vec_id % 100 = 0"))


#: Addresses whose treatment is agreed, whatever words their hosts hold.
AGREED_URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by agreed rules first and then by words in its host."""
    agreed = spark.createDataFrame([(rule, verdict, 1) for rule, verdict in AGREED_URL_RULES], "rule string, verdict string, priority int")
    judged = url_rules.judge_urls(table(spark, base_dir, "pages").select("page_id", "url"), agreed.unionByName(url_rules.host_word_rules(spark)))
    return judged.select("page_id", "host", "path", F.when(F.col("found.priority") == 1, F.col("found.rule")).alias("rule"),
                         F.coalesce("found.verdict", F.lit("allow")).alias("verdict"),
                         F.when(F.col("found.priority") == 0, F.col("found.rule")).alias("word_rule"))
