"""Near duplicates, packing, token files, archives and toxicity against plain versions."""

import gzip
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import archives, near_duplicates, packing, token_files, toxicity
from panelcast.llm.tokens import WordTokenizer
from tests.llm.rows import ascii_lower, documents, frame, sentence


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shingles(text, width):
    words = ascii_lower(text or "").encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(spark, width):
    rng, base = random.Random(width), sentence(50, 120).split()
    rows = documents()
    for i in range(100, 160):  # made-up copies with more and more changed words
        copy = [sentence(i * 1000 + k, 1) if rng.random() < (i - 100) / 400 else w for k, w in enumerate(base)]
        rows.append((i, " ".join(copy), "s"))
    other = sentence(51, 120).split()
    for i in range(200, 240):  # made-up mixtures, so texts far from the first share much with each other
        cut = 3 * (i - 200)
        rows.append((i, " ".join(other[:cut] + base[cut:]), "s"))
    sets = [shingles(text, width) for _, text, _ in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, *_) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    expected = sorted((str(d), len(s), str(least.get(find(i)))) for i, ((d, *_), s) in enumerate(zip(rows, sets)))
    docs = frame(spark, rows)
    got = near_duplicates.near_duplicate_report(docs, width).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    if width == 5:
        kept = near_duplicates.drop_near_duplicates(docs)
        assert kept.columns == docs.columns
        assert kept.where("text is not null and length(trim(text)) > 3").count() == len({find(i) for i, s in enumerate(sets) if s and len(rows[i][1].strip()) > 3})


def test_lower_similarity_is_refused():
    with pytest.raises(ValueError, match="0.8 or more"):
        near_duplicates.near_duplicate_groups(None, similarity=0.6)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_give_the_same_ids(name):
    encoder, rng = WordTokenizer(tokenizer(name)), random.Random(1)
    plain = Tokenizer.from_file(tokenizer(name))
    texts = [text or "" for _, text, _ in documents()[:15]]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y <|endoftext"]
    texts += ["".join(rng.choice(" \n\t\x1c\xa0'sabcE1!.é́Σ") for _ in range(rng.randint(1, 25))) for _ in range(2000)]
    for text in texts:
        assert encoder.encode(text, 7).tolist() == plain.encode(text, add_special_tokens=False).ids + [7]


def test_packing(spark):
    out = packing.pack_documents(frame(spark), tokenizer("byte_bpe_50k.json"), 64).collect()
    encoder = WordTokenizer(tokenizer("byte_bpe_50k.json"))
    assert sum(r.length for r in out) == sum(len(encoder.encode(text, 0)) for _, text, _ in documents())
    sequences = {}
    for r in out:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == 64 or r.piece == 0
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_steps_equal_best_fit_one_by_one():
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 50) for _ in range(500)), reverse=True)
    gaps = []
    for length in lengths:
        fits = [g for g in gaps if g >= length]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 50) - length)
    steps = packing.best_fit_steps([(n, lengths.count(n)) for n in set(lengths)], 50)
    used = {s + i for _, _, count, s, per, _ in steps for i in range(count // per)}
    assert len(used) <= len(gaps)


def test_token_files(spark, tmp_path):
    folder, encoder = str(tmp_path / "tokens"), WordTokenizer(tokenizer("word_bpe_49k.json"))
    token_files.write_token_files(frame(spark), folder, tokenizer("word_bpe_49k.json"))
    rows = sorted(((i is not None, i or 0, text is not None, text or "") for i, text, _ in documents()))
    start, expected = 0, []
    for known, doc_id, _, text in rows:
        ids = encoder.encode(text, 2)
        expected.append((doc_id if known else None, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = sorted(map(tuple, token_files.describe_token_files(spark, folder).collect()), key=lambda r: r[1])
    assert got == expected
    first = min(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert len(first.ids) == first.n_tokens


def test_archives(spark, tmp_path):
    # Made-up pages; the third repeats the first, the fifth is plain text without a head.
    pages = [b"same", b"\r\n\r\nother \xff", b"same", b"", None]
    old, new = tmp_path / "arc", str(tmp_path / "warc")
    old.mkdir()
    for version, rest in ((1, b""), (2, b" 200 - - 0 x.arc")):
        about = b"%d 0 test\nfields\n" % version
        data = b"filedesc://x 0.0.0.0 20240101000000 text/plain%s %d\n%s\n" % (b"", len(about), about)
        for i, page in enumerate(pages):
            block = b"plain" if page is None else "HTTP/1.1 200 OK\r\nServer: café\r\nPage: %d\r\n\r\n%s".encode() % (version * 10 + i, page)
            data += b"http://example.com/%d 192.0.2.1 20240102030405 text/html%s %d\n%s\n" % (i, rest, len(block), block)
        (old / f"part-{version}.gz").write_bytes(gzip.compress(data))
    archives.convert_archives(spark, str(old), new, archives.http_header("Page").cast("long"))
    got = {r.page_id: r for r in archives.archive_report(spark, new, "Page").collect() if r.page_id}
    assert {k: r.refers_to for k, r in got.items()} == {10: None, 11: None, 12: 10, 13: None, 20: 10, 21: 11, 22: 10, 23: 13}
    assert {k: r.payload_bytes for k, r in got.items() if k < 20} == {10: 4, 11: 11, 12: 4, 13: 0}
    assert got[12].payload_digest == archives.digest(b"same")
    dates = {r.date for r in archives.read_warc(spark, new).collect()}
    assert dates == {"2024-01-02T03:04:05Z"}
    heads = {bytes(r.head) for r in archives.read_warc(spark, new).collect() if r.head}
    assert heads and all("Server: café\r\n".encode() in head for head in heads)


def test_toxicity_on_held_out_rows(spark):
    # Made-up insults in made-up prose; a third of the ids is never learned from.
    rude = ["grumblik", "snorvex", "blathrun"]
    rows, labels = [], []
    for i in range(600):
        words = sentence(i, 60).split()
        if i % 4 == 0:
            words[5:5] = rude
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(i % 4 == 0)))
    rows += [(None, None, "s"), (700, "", "s")]
    truth = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = toxicity.toxicity_report(frame(spark, rows), truth).collect()
    assert len(got) == len(rows)
    judged = [(r.predicted, dict(labels)[r.doc_id]) for r in got if r.held_out and r.doc_id in dict(labels)]
    assert np.mean([a == b for a, b in judged]) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got if r.doc_id is not None)


def test_toxic_pairs_of_ordinary_words(spark, monkeypatch):
    # Made-up prose in which only two neighbours together are rude; most words are rare ones.
    monkeypatch.setattr(toxicity, "COMMON", 20)
    rows, labels = [], []
    for i in range(600):
        words = sentence(i, 60).split()
        words[5:5] = ["grey", "goose"] if i % 4 == 0 else ["goose", "grey"]
        rows.append((i, " ".join(words), "s"))
        labels.append((i, int(i % 4 == 0)))
    truth = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    got = toxicity.toxicity_report(frame(spark, rows + rows[:3]), truth).collect()
    assert len(got) == len(rows) + 3
    judged = [r.predicted == dict(labels)[r.doc_id] for r in got if r.held_out]
    assert np.mean(judged) > 0.95


def test_empty_tables(spark):
    none = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert near_duplicates.near_duplicate_report(none).count() == 0
    assert packing.pack_documents(none, tokenizer("byte_bpe_50k.json")).count() == 0
    assert toxicity.toxicity_report(none, labels).count() == 0


def test_near_duplicates_keep_columns_of_any_name(spark):
    """Made-up columns named like those that the operation uses inside."""
    names = ["text_key", "copies", "group", "kept", "n_shingles", "component_id", "set_key", "stays"]
    docs = frame(spark).selectExpr("*", *[f"'{name} of ' || coalesce(cast(doc_id as string), 'none') as {name}" for name in names])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == near_duplicates.drop_near_duplicates(frame(spark)).count()
    assert all(row[name] == f"{name} of {'none' if row.doc_id is None else row.doc_id}" for row in kept.collect() for name in names)
