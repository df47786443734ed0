"""Alignment of two tokenizers against a plain version that tokenises whole texts. All texts are made up."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ordercast.llm import alignment, jobs

SCHEMA = "doc_id bigint, text string, digest string, copies string, part string, id string"  # names used inside


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def table_of(spark, rows):
    return spark.createDataFrame([(k, t, "x", "x", "x", "x") for k, t in rows], SCHEMA)


def expected(folder, rows):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [k for k in range(256) if k not in printable]
    letters = {chr(k): k for k in printable} | {chr(256 + n): k for n, k in enumerate(others)}

    def ends(pieces):
        total, out = 0, []
        for piece in pieces:
            total += len(piece)
            out.append(total)
        return out

    groups, links = {}, {}
    for k, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups[k], links[k] = [], Counter()
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        start = 0
        for stop in sorted(set(ends_a) & set(ends_b)):
            own = ([i for i, e in zip(ids_a, ends_a) if start < e <= stop], [i for i, e in zip(ids_b, ends_b) if start < e <= stop])
            groups[k].append(own)
            links[k].update((x, y) for x in own[0] for y in own[1])
            start = stop
    counts = Counter(pair for own in links.values() for pair in own)
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = {}
    for k, own in groups.items():
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        out[k] = (sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), links[k].total(),
                  sum(n for pair, n in links[k].items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in links[k].items()), text)
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    texts = ["It's a test.", "It's a test.", "It's a  test. ", None, "", " ", "  ", "\n", " \n  x\n y \t z", "a<|endoftext|> <s>b</s> <0x41> <unk>", "left▁right", "漢字かな交じり文 ไทย", "😀😀 é",
             "= " * 30 + "=" * 3000, "naïve   café\r\n};\r\n", "x᠎  y", "1234567 12 1", "\x00\x1c \x7f", "don't  'll", "word " * 1500]
    texts += ["".join(pick.choice(["a", "é", " ", " the", "\n", "ß", "字", "12", "'s", "  ", ".", "\t", " ing", "▁" if k % 9 == 0 else "q"]) for _ in range(60)) for k in range(150)]
    return list(enumerate(texts)) + [(500 + k, "common text") for k in range(200)]


def test_alignment_equals_the_plain_version(spark, folder, rows):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    found = alignment.align(table_of(spark, rows), definition, model, part_bytes=3000)
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()} == expected(folder, rows)
    assert alignment.align(table_of(spark, []), definition, model).count() == 0


def test_job_digests_groups(spark, folder, rows, scratch):
    table_of(spark, [*rows, (None, "no id")]).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.token_alignments(spark, scratch, folder).collect()}
    plain = expected(folder, [*rows, (None, "no id")])
    assert found == {k: (*v[:6], hashlib.sha256(v[6].encode()).hexdigest() if v[6] else "") for k, v in plain.items()}
