"""What the whole-table text jobs return, column by column, against plain Python on tables with NULLs and repeated rows, and the pipeline's stages."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from pointclust.llm import jobs, neighbours

SPACE = " \t\n\u000b\f\r"


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, texts):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    return {r.doc_id: r for r in rows}


def test_secrets_of_documents(spark, odd, texts):
    assign = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, r in by_id(jobs.document_secrets(spark, odd), texts).items():
        text = texts[i].text or ""
        found = [[m.span() for m in re.finditer(assign, text) if len(m[2]) >= 12], [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
                 [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(map(len, found))
        base = sorted((start, kind, end) for kind, spans in enumerate(found) for start, end in spans)
        named = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in base]
        assert r.base_sha256 == sha(",".join(named)) and set(named) <= set(r.spans.split(",")) | {""}


def test_measures_of_documents(spark, odd, texts):
    for i, r in by_id(jobs.document_quality(spark, odd), texts).items():
        text = texts[i].text or ""
        own = words(text)
        windows = Counter(zip(own, own[1:], own[2:]))
        covered = {k + j for k in range(len(own) - 2) if windows[tuple(own[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own)) and not (r.base_failed and r.kept)


def test_packed_pieces_hold_every_token_once(spark, odd, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces, filled = {}, {}
    for r in jobs.packed_documents(spark, odd).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, own in pieces.items():
        ids, at = [*tokenizer.encode(texts[i].text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(own, key=lambda r: r.start):
            part = b"".join(t.to_bytes(4, "little") for t in ids[r.start:r.start + r.length])
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(part))
            at += r.length
        assert at == len(ids)
    for spans in filled.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _n in sorted(spans)] == ends[:-1] and ends[-1] <= 1024


def test_mix_comes_near_its_targets(spark, odd, texts):
    rows = by_id(jobs.mixed_documents(spark, odd), texts)
    sizes, taken, targets = Counter(), Counter(), {}
    for i, r in rows.items():
        source = texts[i].source
        assert r.size == len(words(texts[i].text)) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        targets[source] = r.target
    order = sorted(sizes, key=lambda s: (s is None, s))
    left, free, want = float(sum(sizes.values())), {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while full := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in full:
            want[s] = 3 * sizes[s]
        left -= sum(want[s] for s in full)
        free = {s: w for s, w in free.items() if s not in full}
    want |= {s: left * w / sum(free.values()) for s, w in free.items()}
    largest = max(len(words(r.text)) for r in texts.values())
    for s in order:
        assert targets[s] == pytest.approx(want[s]) and abs(taken[s] - targets[s]) <= largest
    assert all(r.source_size == sizes[texts[i].source] for i, r in rows.items())


@pytest.mark.parametrize("job", [jobs.document_languages, jobs.document_toxicity])
def test_predictions_hold_on_documents_that_were_not_learnt(spark, sf01, odd, texts, job):
    truth = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id", "left").collect()}
    right = []
    for i, r in by_id(job(spark, sf01), truth).items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1
        known, found = (truth[i].lang, r.lang_pred) if job is jobs.document_languages else (truth[i].toxic, r.predicted)
        if r.held_out and known is not None:
            right.append(known == found)
    assert len(right) > 20 and sum(right) / len(right) > 0.9
    for i, r in by_id(job(spark, odd), texts).items():
        assert 0 <= r.score <= 1 and (job is jobs.document_toxicity or (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[i].text or "")))


def test_pages_are_judged_by_the_longest_listed_rule(spark, odd):
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    for r in jobs.judged_pages(spark, odd).collect():
        host, path = "", ""
        if pages[r.page_id] and "://" in pages[r.page_id]:
            rest = pages[r.page_id].split("://", 1)[1]
            host = re.match("[^/?#]*", rest)[0]
            path = re.match("[^?#]*", rest[len(host):])[0]
            host = host.translate({c: c + 32 for c in range(65, 91)})
        fits = [(len(d + p), d + p, v) for v, d, p in jobs.LISTED_DOMAINS if (host == d or host.endswith("." + d)) and path.startswith(p)]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict == max(fits)[2] if fits else r.verdict in ("allow", "block")


def test_next_row_with_sparse_and_crowded_keys(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "RANGE_ROWS", 7)
    keys = [*range(-5, 60), 10 ** 15, 10 ** 17, -10 ** 16, *(i * 10 ** 12 for i in range(1, 40))]
    got = {r.doc_id: r.after for r in neighbours.with_next(spark.createDataFrame([(k, str(k)) for k in keys], "doc_id long, text string"), after="text").collect()}
    ordered = sorted(keys, reverse=True)
    assert got == {k: str(n) for k, n in zip(ordered, ordered[1:] + ordered[:1])}
    one = spark.createDataFrame([(4, "x")], "doc_id long, text string")
    assert neighbours.with_next(one, after="text").first().after == "x" and neighbours.with_next(one.limit(0), after="text").count() == 0


def test_pipeline_stages_take_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    docs = docs.union(docs.where("doc_id % 50 = 0"))
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        out = stage(spark, docs, odd)
        assert name == "packing" or out.columns == docs.columns
        assert out.count() > 0 and out.select("doc_id").join(docs, "doc_id", "left_anti").isEmpty()
    whole = corpus_pipeline.run(spark, odd)
    assert whole.count() > 0
