"""Labelled findings from which the secret scan learns.

All values are made up: each format below is a rule that turns a checksum of the
row's number into a value. Half of the formats are secrets, half only look like
them, and both kinds also stand beside words that say nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FORMAT = 120
PLAIN_WORDS = "the value is,see also,and then,with,we found,der neue,avec le"

# Building blocks: 64 hexadecimal digits, 40 mixed letters and digits, 16 digits.
_HEX = "sha2(concat(format, id), 256)"
_MIXED = f"translate(base64(unhex({_HEX})), '+/=', 'aZ7')"
_DIGITS = f"lpad(cast(conv(substring({_HEX}, 1, 13), 16, 10) as string), 16, '4')"
_DAY = "lpad(id % 28 + 1, 2, '0')"

# Name, whether it is a secret, the words that often stand before it, the value.
FORMATS = (
    ("hex_token", True, "token,access token,auth", f"substring({_HEX}, 1, 24 + id % 3 * 8)"),
    ("mixed_key", True, "api_key,apikey,client secret", f"substring({_MIXED}, 1, 24 + id % 16)"),
    ("cloud_key", True, "aws key,access key id,credential", f"concat('AKIA', upper(substring({_MIXED}, 3, 16)))"),
    ("prefixed_key", True, "token,bearer,push with", f"concat(element_at(array('ghp_', 'sk_live_', 'xoxb-', 'glpat-'), int(id % 4 + 1)), substring({_MIXED}, 1, 30))"),
    ("signed_token", True, "authorization bearer,bearer,session", f"concat('eyJhbGciOi', substring({_MIXED}, 1, 12), '.', {_MIXED}, '.', substring({_MIXED}, 5, 30))"),
    ("password", True, "password,passwd,pwd", f"concat(substring({_MIXED}, 2, 8), '-', substring({_MIXED}, 20, 5), '9')"),
    ("card_number", False, "card,account,order", _DIGITS),
    ("phone_number", False, "call,phone,mobile", f"concat('0049', substring({_DIGITS}, 4, 9 + id % 3))"),
    ("instant", False, "at,millis,created", f"concat('17', substring({_DIGITS}, 5, 11))"),
    ("address", False, "host,server,from", "concat(100 + id % 150, '.', 100 + id * 7 % 150, '.', 10 + id * 3 % 90, '.', 10 + id % 90)"),
    ("checksum", False, "commit,revision,sha256 of file", f"substring({_HEX}, 1, 40)"),
    ("request_id", False, "request,trace id,uuid", f"concat_ws('-', substring({_HEX}, 1, 8), substring({_HEX}, 9, 4), substring({_HEX}, 13, 4), substring({_HEX}, 17, 4), substring({_HEX}, 21, 12))"),
    ("time", False, "on,since,updated", f"concat('2024-', lpad(id % 12 + 1, 2, '0'), '-', {_DAY}, 'T10.', {_DAY}, '.00')"),
    ("file_name", False, "see,open,download", "concat(element_at(array('report-', 'release-notes-', 'invoice_', 'backup.'), int(id % 4 + 1)), 2000 + id % 30, element_at(array('-final.pdf', '.html', '.tar.gz'), int(id % 3 + 1)))"),
    ("page", False, "under,page,docs", "concat('guide/chapter', id % 40, '/introduction/part', id % 7, '.html')"),
    ("mail", False, "write to,contact,mail", "concat('mail', id % 50, '.example.com')"),
)


def labelled_findings(spark: SparkSession) -> DataFrame:
    """Findings as the scan's ``candidates`` gives them, with ``format`` and ``is_secret``."""
    tables = []
    for number, (name, is_secret, words, value) in enumerate(FORMATS):
        beside = F.split(F.lit(words), ",")
        plain = F.split(F.lit(PLAIN_WORDS), ",")
        pick = lambda choices, count: F.get(choices, (F.crc32(F.concat("format", "id").cast("binary")) % count).cast("int"))
        # Every fifth stands beside words that say nothing.
        before = F.when(F.col("id") % 5 == 0, pick(plain, len(PLAIN_WORDS.split(",")))).otherwise(
            pick(beside, len(words.split(","))))
        rows = spark.range(ROWS_PER_FORMAT, numPartitions=1).withColumn("format", F.lit(name))
        tables.append(rows.select(
            (F.col("id") + number * ROWS_PER_FORMAT).alias("doc_id"), F.lit("").alias("path"), F.lit(1).cast("bigint").alias("word_no"),
            F.expr(value).alias("value"), before.alias("before"), pick(plain, len(PLAIN_WORDS.split(","))).alias("after"),
            "format", F.lit(is_secret).alias("is_secret")))
    return reduce(DataFrame.unionByName, tables)
