"""Made-up findings that teach the secret scan, for corpora without labelled ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegrid.llm import secrets

#: One text in so many lends its words to the made-up findings.
LENDERS = 20


def made_up_findings(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """Labelled findings.  Into sentences of real documents go invented keys in
    the usual forms (label 1), and invented digests, paths, addresses and the
    documents' own long words (label 0).  No value is a real credential."""
    lent = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(LENDERS)) == 0).select(
        "doc_id", F.split(F.substring("text", 1, 400), " ").alias("w"))
    key = F.sha2(F.col("doc_id").cast("string"), 256)
    words = F.array_join(F.slice("w", 1, 5), " ")
    path = F.lower(F.array_join(F.slice("w", 6, 5), "/"))
    short, mixed = F.substring(key, 1, 40), F.translate(F.base64(F.unhex(key)), "=", "")
    capitals, alike = F.upper(F.translate(mixed, "+/", "Xq")), F.translate(mixed, "+/", "Xq")
    signs = F.translate(mixed, "aeimquyBFJNRVZ37", "!@#$&*%!@#$&*%^?")
    plain = F.lower(F.regexp_replace(F.array_join(F.slice("w", 11, 3), "-"), r"[^\p{L}-]", ""))
    forms = [
        (1, F.concat(F.lit('token = "'), short, F.lit('"'))), (1, F.concat(F.lit("api_key: "), mixed)),
        (1, F.concat(F.lit("password='"), F.substring(mixed, 1, 20), F.lit("'"))),
        (1, F.concat(F.lit("Authorization: Bearer "), mixed)),
        (1, F.concat(F.lit("API_KEY="), short)), (1, F.concat(F.lit("token="), mixed)),
        (1, F.concat(F.lit("passwd="), F.substring(mixed, 5, 10))),
        (1, F.concat(F.lit('db_password: "'), F.substring(signs, 1, 12), F.lit('"'))),
        (1, F.concat(F.lit("SECRET="), F.substring(signs, 9, 24))),
        (1, F.concat(F.lit("postgres://admin:"), F.substring(mixed, 3, 14), F.lit("@db.example.com/main"))),
        (1, F.concat(F.lit("https://bot:"), F.substring(signs, 2, 10), F.lit("@example.org"))),
        (1, F.concat(F.lit("ghp_"), F.substring(alike, 1, 36))), (1, F.concat(F.lit("sk_live_"), F.substring(alike, 4, 24))),
        (1, F.concat(F.lit("AKIA"), F.substring(capitals, 1, 16))),
        (1, F.concat(F.lit("eyJ"), F.substring(alike, 1, 17), F.lit(".eyJ"), F.substring(alike, 9, 30), F.lit("."), alike)),
        (0, F.concat(F.lit("sha512-"), mixed, mixed, F.lit("=="))), (0, F.concat(F.lit('"sha256-'), mixed, F.lit('="'))),
        (0, F.concat(F.lit("https://www.example.com:8080/"), path)),
        (0, F.concat(F.lit("key: "), plain)), (0, F.concat(F.lit("author="), plain)),
        (0, F.concat(F.lit('access: "'), plain, F.lit('"'))),
        (0, F.concat(F.lit("commit "), short)), (0, F.concat(F.lit("sha256: "), key)),
        (0, F.concat(F.lit("https://www.example.com/"), path)), (0, F.concat(F.lit("key words "), path)),
        (0, F.concat(F.lit("card "), F.translate(F.substring(key, 1, 16), "abcdef", "123456"))),
    ]
    texts = lent.select(F.explode(F.array(*[
        F.struct(F.lit(label).alias("label"), F.concat(words, F.lit(" "), form, F.lit(" "), words).alias("text"))
        for label, form in forms])).alias("f")).select("f.*")
    planted = secrets.candidates(texts.withColumnRenamed("label", "doc_id"), dictionary)
    marks = (r"(token = \"|api_key: |password='|Bearer |API_KEY=|token=|passwd=|db_password: \"|SECRET=|://admin:|://bot:)$")
    issued = F.col("value").rlike("^(ghp_|sk_live_|AKIA|eyJ)")
    return planted.select("features", ((F.col("id") == 1) & (F.col("before").rlike(marks) | issued)).cast("int").alias("label"))
