"""Small tables made up for the tests, with odd rows; no secret or insult in them is real."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "the of river stone idiot under licence light moss éclair ñandú 42 water and lamp".split()


def texts() -> list[str | None]:
    pick = random.Random(7)
    say = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    base = say(300)
    return [
        None, "", " \n\t ", "!!!", "one", "A", base, base, base + " more", base.replace("moss", "MOSS", 1),
        base.replace("river", "rivers", 1), say(5000), "é" * 40, "\x00\x0b\x0c tab\tseparated\x1fwords",
        "password = hunter22, token='abc' secret:\"tok/en+val=\" API_KEY=x apikey: 123456 passwd=passwd=abcdef",
        "AKIA" + "A" * 16 + " AKIA123 xAKIAAKIA" + "B" * 20 + " " + "0123456789abcdef" * 4 + " ABCDEF" * 5,
        "ü token=abcdef " * 50 + "deadbeef" * 3,
        "Released under the MIT License.\nunder the mit license under the MIT-license, under the mit licenses",
        "cc by nc cc by nc\nCC BY-NC 4.0 Apache License,\nVersion 2.0", "cc-by-nc", "under the mit license",
        "Licensed under the Apache License, Version 2.0.\nNothing else.",
        "-----BEGIN RSA PRIVATE KEY----- AAAA",
    ]


def documents(spark: SparkSession) -> DataFrame:
    rows = [(i * 3 - 5, t, None if i % 5 == 0 else f"site{i % 2}") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")
