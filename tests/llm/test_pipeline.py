"""Stages of the corpus pipeline one after another, over small rows made up for the tests."""

import base64
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_near_duplicates, drop_repeated_lines, identify_language, pack, redact_secrets, run


def made_up_key(seed, size=600):
    """Lines like those of a private key; the bytes are random and belong to no real key."""
    body = base64.b64encode(b"\x30\x82\x02\x5c\x02\x01\x00" + random.Random(seed).randbytes(size)).decode()
    return [body[i : i + 64] for i in range(0, len(body), 64)]


def test_keys_leave_the_corpus_though_their_headers_repeat(spark, texts):
    keys = {i: made_up_key(i, size) for i, size in ((1, 600), (2, 600), (3, 41))}
    whole = {i: "\n".join([f"before {i}", "-----BEGIN PRIVATE KEY-----", *key, "-----END PRIVATE KEY-----", f"after {i}"]) for i, key in keys.items()}
    clean = redact_secrets(spark, drop_repeated_lines(spark, texts(*whole.items()), ""), "")
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {i: f"before {i}\n[secret]\nafter {i}" for i in keys}


def test_texts_unlike_every_language_leave_the_corpus(spark, texts):
    draw = random.Random(2)
    words = {
        "en": "the cat sat on mat and dog barked at it while they were walking home through rain with their friends".split(),
        "de": "die katze sitzt auf der matte und hund bellt sie an während wir durch den regen nach hause gehen".split(),
    }
    rows = [(i, " ".join(draw.choices(words["en" if i % 2 else "de"], k=5 + i % 60))) for i in range(240)]
    # Gibberish and scripts that no labelled text has, all made up.
    letters = ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшыэюя", "".join(map(chr, range(0x4E00, 0x4F00))), "αβγδεζηθικλμνξοπρστυφχψω"]
    odd = [(1000 + i, " ".join("".join(draw.choices(letters[i % 4], k=7)) for _ in range(40))) for i in range(80)]
    short = [(2000, "the cat"), (2001, "der hund")]
    docs = texts(*rows, *odd, *short).withColumn("lang", F.when(F.col("doc_id") < 240, F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de")))
    left = {r["doc_id"]: r["lang"] for r in identify_language(spark, docs, "").collect()}
    assert left == {i: "en" if i % 2 else "de" for i, _ in rows} | {2000: "en", 2001: "de"}


def test_all_stages_keep_every_column(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)]
    texts = {i: " ".join(draw.choices(words, k=60)) for i in range(40)}
    texts |= {50 + i: texts[i].replace(texts[i].split()[7], "changed") for i in range(5)}  # near copies
    texts[60] = texts[0] + "\n" + " ".join(draw.choices(words, k=60)) + ' password = "made-up-credential-77"'
    rows = [(i, t, "xx", len(t), "mine", i, "too") for i, t in texts.items()] + [(90, None, None, 0, "mine", 90, "too"), (91, "", "xx", 0, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, secrets string, repeated_lines long, template string")
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "n_chars", "secrets", "repeated_lines", "template"]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == {*range(40), 60}
    assert all((r["secrets"], r["repeated_lines"], r["template"], r["n_chars"]) == ("mine", i, "too", len(r["text"])) for i, r in left.items())
    assert "made-up" not in left[60]["text"] and texts[0] not in left[60]["text"]


def test_near_duplicates_leave_one_of_a_group(spark, texts):
    long = " ".join(f"word{i}" for i in range(100))
    docs = texts((1, long), (2, long), (3, long.replace("word50", "other")), (4, "another text"), (5, None), (None, long))
    assert {r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()} >= {1, 4, 5}
    assert not {2, 3} & {r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()}


def test_run_packs_what_is_left(spark, tmp_path):
    rows = [(i, f"Document {i} has a line of its own about topic {i * 7919}.", "en") for i in range(30)] + [(30, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= set(range(30)) and len(packed) >= 1 and {r["offset"] for r in packed} >= {0}
    assert pack(spark, documents.where("false"), "").count() == 0
