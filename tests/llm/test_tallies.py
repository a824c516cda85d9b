from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerline.llm import tallies
from ledgerline.llm.text_batches import words


def test_counts_of_two_tables_match_plain_counting(spark):
    def word_hashes(texts):
        return (run.hashes for run in words(texts))

    few, many = ["a b a", None, "", "c"], [f"a w{i % 700} w{i % 30}" for i in range(2000)]
    frames = {name: spark.createDataFrame([(t,) for t in texts], "text string").repartition(3) for name, texts in (("few", few), ("many", many))}
    found = {row["code"]: (row["few"], row["many"]) for row in tallies.tally(frames, word_hashes).collect()}
    plain = [Counter(np.concatenate([run.view(np.int64) for run in word_hashes(pa.array(texts, pa.string()))]).tolist()) for texts in (few, many)]
    assert found == {code: (plain[0][code], plain[1][code]) for code in plain[0] | plain[1]}


def test_counts_are_sent_in_little_space():
    # A million pairs of 40,000 words, nearly all new: as rows each takes 8 bytes for the pair alone.
    codes = np.unique(np.random.default_rng(1).integers(0, 1 << 32, 1_000_000).astype(np.uint64))
    steps = np.diff(codes, prepend=np.uint64(0))
    packed, times = tallies.pack(steps), tallies.pack(np.ones(len(codes), np.int64))
    assert len(packed) + len(times) < 3 * len(codes)
    assert np.array_equal(tallies.unpack(packed, len(codes)), steps)
