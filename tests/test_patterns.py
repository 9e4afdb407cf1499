"""LIKE joins and the lines that allocation rules pick."""

from __future__ import annotations

import datetime as dt
import random
import re
from planledger.functions.patterns import join_like


def test_pattern_joins_equal_trying_everything(spark):
    choose = random.Random(4)
    codes = ["", None, "a%b", "a\\b", "NA0300-FIN-00042"] + ["".join(choose.choices("aAb-4", k=choose.randint(1, 14))) for _ in range(150)]
    patterns = ["%", "", None, "_", "%-4", "a\\b", "%-FIN-%", "NA0300-FIN-000__", "____"]
    patterns += ["".join(choose.choices("aAb-4%_", k=choose.randint(1, 9))) for _ in range(150)]
    texts = spark.createDataFrame(list(enumerate(codes)), "t long, code string")
    rules = spark.createDataFrame(list(enumerate(patterns)), "p long, pattern string")
    found = sorted((r.t, r.p) for r in join_like(texts, "code", rules, "pattern").collect())
    as_regex = [None if p is None else re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in p)) for p in patterns]
    assert found == [(t, p) for t, code in enumerate(codes) for p, r in enumerate(as_regex) if code is not None and r and r.fullmatch(code)]
