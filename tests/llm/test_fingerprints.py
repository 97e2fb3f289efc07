"""Document fingerprints: which terms count, and what edits change."""

import random

from pyspark.sql import functions as F

from linework.llm import fingerprints as fp


def listed(spark, words, lexicon):
    """The words whose bit the lexicon holds."""
    term = F.get(fp.terms(F.col("w")), F.lit(0))
    has = F.getbit(F.get(lexicon, fp._word(term)), term.bitwiseAND(63).cast("int")) == 1
    return {r.w for r in spark.createDataFrame([(w,) for w in words], "w string").where(has).collect()}


def test_lexicon_holds_the_terms_of_middling_rarity(spark):
    random.seed(2)
    share = {f"w{i}": i / 100 for i in range(1, 60)}
    texts = [" ".join(w.upper() for w, p in share.items() if random.random() < p for _ in range(2)) for _ in range(400)]
    held = {w: sum(w.upper() in t.split() for t in texts) for w in share}
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, count string")
    lexicon = fp.choose_lexicon(docs, rarest=0.1, commonest=0.3)
    assert listed(spark, share, lexicon) == {w for w, n in held.items() if 40 <= n <= 120}


def test_edits_change_the_parts_they_touch(spark):
    random.seed(6)
    words = [f"term{i}" for i in range(3_000)]
    texts = [random.sample(words, 12), random.sample(words, 300), random.sample(words, 3_000) * 20]
    pairs = []
    for text in texts:
        shuffled = random.sample(text, len(text))
        tenth = [f"new{i}" if i % 10 == 0 else w for i, w in enumerate(dict.fromkeys(text))]
        other = [f"else{i}" for i in range(len(text))]
        pairs += [(" ".join(text), " ".join(t)) for t in (shuffled, tenth, other)]
    df = spark.createDataFrame(pairs, "a string, b string")
    lexicon = fp.choose_lexicon(df.select(F.col("a").alias("text")), rarest=0.0, commonest=1.0)
    got = [r[0] for r in df.select(fp.likeness(fp.fingerprint(F.col("a"), lexicon), fp.fingerprint(F.col("b"), lexicon))).collect()]
    assert got[0::3] == [1.0] * 3
    assert all(0.5 < x < 1.0 for x in got[1::3])
    assert all(x < 0.1 for x in got[2::3])


def test_texts_without_terms_have_an_empty_fingerprint(spark):
    docs = spark.createDataFrame([(None,), ("",), (" .,!\n",), ("Été 42",), ("été, 42",)], "text string")
    lexicon = fp.choose_lexicon(docs.limit(0))
    parts = fp.fingerprint(F.col("text"), lexicon)
    rows = docs.select(parts.alias("f"), fp.as_text(parts).alias("t"), fp.likeness(parts, parts).alias("self")).collect()
    assert [len(r.f) for r in rows] == [0, 0, 0, 32, 32] and rows[3] == rows[4]
    assert [len(r.t) for r in rows] == [0, 0, 0, 256, 256] and {r.self for r in rows} == {1.0}
    empty = fp.likeness(F.array().cast("array<int>"), fp.fingerprint(F.lit("a"), lexicon))
    assert docs.limit(1).select(empty).first()[0] == 0.0
