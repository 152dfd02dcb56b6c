"""Texts with very many secrets, all made up for the test."""

import re
import time

from gwasforge.llm import secret_scan


def test_time_grows_with_the_text(spark):
    seconds = {}
    for count in (10, 5_000, 40_000):
        text = " ".join(f"é token = {n:08d}abc" for n in range(count))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        began = time.monotonic()
        found = secret_scan.find_secrets(docs).first()["secrets"]
        seconds[count] = time.monotonic() - began
        want = [match.span() for match in re.finditer(r"token = \w+", text)]
        assert [(s["start"], s["end"]) for s in found if s["kind"] == "assign"] == want
    # Eight times the secrets; the first run also pays for starting up.
    assert seconds[40_000] < 12 * max(seconds[5_000], 1), seconds
