"""Operators on texts, against plain versions over small rows made up for the tests."""

import hashlib
import os
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from starmart.llm.language import identify_languages, learn_profiles, least_scores, text_vector
from starmart.llm.licences import scan_licences
from starmart.llm.lines import repeated_lines, without_repeated_lines
from starmart.llm.near_duplicates import near_duplicates
from starmart.llm.packing import pack_documents, piece_bounds
from starmart.llm.pieces import encode_documents
from starmart.llm.secrets import find_secrets, redacted, secret_report
from starmart.llm.trigrams import trigram_query

TEN = "one two three four five six seven eight nine ten"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_lines_one_word_apart_repeat_the_earliest(texts):
    docs = texts((1, TEN), (2, TEN.upper() + "\n\nx"), (3, TEN.replace("five", "cinq")), (4, "zero " + TEN),
                 (5, TEN.replace("five", "cinq").replace("two", "deux")), (6, "a b c\na b d\na b c"), (7, None), (8, ""), (None, TEN))
    found = {(r[0], r[1]): (r[2], r[3]) for r in repeated_lines(docs).collect()}
    # Document 5 has two changed words against 1 but one against 3.
    assert found == {(2, 0): (1, 0), (3, 0): (1, 0), (4, 0): (1, 0), (5, 0): (3, 0), (6, 2): (6, 0)}
    left = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs).collect()}
    assert left == {1: TEN, 2: "\nx", 3: "", 4: "", 5: "", 6: "a b c\na b d", 7: None, 8: "", None: TEN}


def test_repeated_lines_equal_all_pairs(texts):
    """Random lines of 1 to 20 words, each a copy of an earlier one with up to two letters or words changed, or new."""
    draw = random.Random(11)
    words = ["a", "be", "sea", "über", "年", "2020", "2021", "company", "rights", "reserved", "é", "I"]
    lines = []
    for _ in range(500):
        line = list(draw.choice(lines)) if lines and draw.random() < 0.7 else list(" ".join(draw.choices(words, k=draw.randint(1, 20))))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(line) + 1)
            line[at : at + draw.randint(0, 1)] = draw.choice(["", "x", " ", "é", "Y"])
        lines.append("".join(line))

    def near(a, b):
        a, b = a.lower().split(), b.lower().split()
        if (len(a) < 8) != (len(b) < 8):
            return False
        if len(a) < 8:
            a, b = " ".join(a), " ".join(b)
            if min(len(a), len(b)) < 20:
                return a == b
        a, b = sorted((a, b), key=len)
        return any(a[:i] == b[:i] and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]) for i in range(len(b)))

    expected = {}
    for at, line in enumerate(lines):
        equal = [i for i in range(at) if lines[i].lower().split() == line.lower().split()]
        first = next(iter(equal), None) if equal else next((i for i in range(at) if near(lines[i], line)), None)
        if first is not None and line.split():
            expected[divmod(at, 10)] = divmod(first, 10)
    docs = texts(*[(i, "\n".join(lines[10 * i : 10 * i + 10])) for i in range(50)])
    assert {(r[0], r[1]): (r[2], r[3]) for r in repeated_lines(docs).collect()} == expected
    notice = "Copyright {} Example Company all rights"
    years = texts((1, notice.format(2020)), (2, notice.format(2021)), (3, "Chapter 1\nChapter 2"), (4, "own\n\n" + notice.format(2020) + "\nlast"))
    left = {r["doc_id"]: r["text"] for r in without_repeated_lines(years).collect()}
    assert left == {1: notice.format(2020), 2: "", 3: "Chapter 1\nChapter 2", 4: "own\n\nlast"}
    assert without_repeated_lines(texts()).count() == 0


def test_near_duplicates_equal_all_pairs(texts):
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(words[: 40 + i])) for i in range(20)] + [(30, " ".join(reversed(words))), (31, "A b"), (32, "a  B"), (33, None), (34, " ")]
    sets = {}
    for doc, text in rows:
        split = (text or "").lower().split()
        sets[doc] = {tuple(split[i : i + 4]) for i in range(max(1, len(split) - 3))} if split else set()
    group = {doc: doc for doc in sets}
    for _ in rows:
        for a, b in combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(texts(*rows), words=4).collect()}
    assert found == {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}
    assert near_duplicates(texts()).count() == 0


def test_near_duplicates_without_an_id_stand_for_no_other(texts):
    found = near_duplicates(texts((5, TEN), (None, TEN), (7, TEN), (None, "x y"), (3, TEN + " eleven"), (None, None)), words=4).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in found) == [
        ("3", "3", True), ("5", "3", False), ("7", "3", False), ("None", "None", True), ("None", "None", True), ("None", "None", True)
    ]


def test_secrets_equal_regular_expressions(texts):
    # Made-up credentials.
    rows = [(1, "é token=abcdefgh"), (2, "token=token: abcdefgh API_KEY = \"hunter2hunter\" " + "ab12" * 7), (3, "AKIA12 AKIA" + "A1" * 9 + " deadbeef"),
            (None, "secret: 'abcdef'"), (4, None), (5, ""), (5, "password=short1")]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for doc, text in rows:
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        joined = ",".join(s for _, _, s in sorted(spans))
        expected.append((str(doc), joined, hashlib.sha256(joined.encode()).hexdigest()))
    found = secret_report(texts(*rows)).select(F.col("doc_id").cast("string"), "spans", "base_sha256").collect()
    assert sorted((str(a), b, c) for a, b, c in found) == sorted(expected)
    clean = find_secrets(texts(rows[0], rows[4])).select(redacted(F.col("text"), F.col("secrets"))).collect()
    assert {r[0] for r in clean} == {"é [secret]", None}


def test_many_secrets_in_one_text(texts):
    # Made-up checksums, more than a block of them, and letters of one to four bytes around them.
    text = "\ufeff" + "".join(f"é{i}\U0001f600 {'ab12' * 6}{i % 10}z" for i in range(1500))
    clean = re.sub("[0-9a-f]{24,}", "[secret]", text)
    found = find_secrets(texts((1, text), (2, "x" * 50))).select("doc_id", F.size("secrets"), redacted(F.col("text"), F.col("secrets")))
    assert sorted(map(tuple, found.collect())) == [(1, 1500, clean), (2, 0, "x" * 50)]


def test_overlapping_secrets_share_a_mark(spark):
    spans = [(0, 2), (4, 9), (5, 6), (6, 11), (11, 12), (14, 15)]
    secrets = F.array(*[F.struct(F.lit(a).cast("bigint").alias("start"), F.lit(b).cast("bigint").alias("end")) for a, b in spans])
    assert spark.range(1).select(redacted(F.lit("abcdefghijklmno"), secrets)).first()[0] == "[secret]cd[secret][secret]mn[secret]"


def test_private_keys_are_found_whole(texts):
    # Made-up keys: the lines are random letters.
    draw = random.Random(5)
    lines = ["".join(draw.choices("ABCDEFabcdef0123456789+/xyzXYZ", k=64)) for _ in range(5)] + ["aB3="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(lines)
    rows = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n[secret]\nb",
        f"a\n{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n{body}\nThen more text.": "a\n[secret]\nThen more text.",
        f'{{"key": "{begin}\\n{body}\\n{end}\\n"}}'.replace("\n", "\\n"): '{"key": "[secret]\\n"}',
        f"a\n{body}\nb c": "a\n[secret]\nb c",
        f"The line {begin} starts a key.": "The line [secret] starts a key.",
        f"-----BEGIN CERTIFICATE-----\n{body}\n-----END CERTIFICATE-----\nb": None,
        "word " * 50 + "/" * 70 + "\n" + "/" * 70: None,
        f"one line {lines[0]} in a text": None,
    }
    found = find_secrets(texts(*enumerate(rows))).select("doc_id", redacted(F.col("text"), F.col("secrets")))
    assert dict(map(tuple, found.collect())) == {i: text if clean is None else clean for i, (text, clean) in enumerate(rows.items())}


def test_trigram_queries():
    assert trigram_query("ab[0-9]+") == []
    assert trigram_query("(token|key)x?=") == sorted([frozenset(["tok", "oke", "ken", "en="]), frozenset(["tok", "oke", "ken", "enx", "nx="]), frozenset(["key", "ey="]), frozenset(["key", "eyx", "yx="])], key=sorted)


def test_packing_covers_every_token_once(texts):
    rows = [(i, "word " * (37 * i)) for i in range(1, 60)] + [(100, None), (101, "")]
    packed = pack_documents(texts(*rows), tokenizer("byte_bpe_50k.tiktoken"), capacity=256).toPandas()
    for _, pieces in packed.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert list(zip(pieces["start"], pieces["length"])) == piece_bounds(int(pieces["length"].sum()), 256)
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 256
    assert packed["doc_id"].nunique() == len(rows)
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 256) + 2


def test_languages_are_told_apart(texts, spark):
    english, german = "the cat sat on the mat and the dog barked at it", "die katze sitzt auf der matte und der hund bellt sie an"
    docs = texts(*[(i, english if i % 2 else german) for i in range(60)], (60, None), (61, "12 !"), (62, "X"))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") >= 60, None).when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    found = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") and 0.9 < found[i]["score"] <= 1 for i in range(60))
    assert found[60]["lang_pred"] == found[61]["lang_pred"] == "und" and found[60]["score"] == 0
    assert {r["lang_pred"] for r in identify_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_all_texts_of_a_language_are_learned_from(texts, spark):
    """One text among 6,000 counts as much as any other, in the profile and in the bounds."""
    import numpy as np

    common, other = "the cat sat on the mat", "quick brown foxes jump"
    docs = texts(*[(i, common) for i in range(3000)], *[(i, other) for i in range(3000, 6000)]).withColumn("lang", F.lit("en"))
    vectors = [v / np.linalg.norm(v) for v in map(text_vector, (common, other))]
    whole = lambda a, b: (v := a * vectors[0] + b * vectors[1]) / np.linalg.norm(v)
    assert np.allclose(learn_profiles(docs)["en"], whole(1, 1), atol=1e-6)
    assert np.allclose(learn_profiles(docs.where("doc_id < 3001"))["en"], whole(3000, 1), atol=1e-6)
    # Just over half of the excerpts are of the first text, so the median is its score.
    profile = {"en": vectors[0]}
    assert abs(least_scores(docs.where("doc_id < 5999"), profile)[5] - 0.2) < 1e-4
    assert least_scores(docs.where("doc_id > 0"), profile)[5] < 0.15


def test_licence_notices(texts):
    docs = texts((1, "x ALL rights, reserved. all rights reserved"), (2, "Licensed under CC BY-NC 4.0."), (3, "rights all reserved public license"),
                 (4, "Released under the MIT License."), (5, None), (6, "GNU General Public License, version 3"))
    found = {r["doc_id"]: tuple(r)[1:-1] for r in scan_licences(docs).collect()}
    assert found == {1: (7, 2, 1, 4, "reserved", "reserved"), 2: (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc"), 3: (5, 0, None, None, "", ""),
                     4: (5, 0, None, None, "", "mit"), 5: (0, 0, None, None, "", ""), 6: (6, 1, 1, 1, "gpl", "gpl,gpl-3.0")}


def test_pieces_are_those_of_the_library(texts):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    rows = ["", "  ", " a\nb\t c ", "a  b   c    d", "日本語 テキスト\n\n", "\U0001F600é́ </s>", "}\r\n{", "a" * 3000, "the theory of thermal theft", "x▁y"]
    found = {r["doc_id"]: r for r in encode_documents(texts(*enumerate(rows), (99, None)), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, text in enumerate(rows):
        assert found[i]["ids"] == library.encode(text) and found[i]["restored"] == ("▁" not in text)
    assert found[99]["ids"] == []
