import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs
from tokenizers import Tokenizer

from turnstile.llm.token_files import (SEQUENCES_PER_BATCH, TOKENIZER_FILE, SequenceFile, SequenceWriter, WordEncoder, read_token_files,
                                       stored_token_digests, write_token_files)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def odd_texts():
    rng = random.Random(4)
    alphabet = list("abcdeéßİΣ   \n\t'sd12½.,! \u001c ́日本😀") + ["|", "<|endoftext|>", "the ", "It's "]
    return [None, "", " \n ", "Σ ΑΣ it's 'sun", *("".join(rng.choice(alphabet) for _ in range(150)) for _ in range(80)),
            "word " * 30000, "same", "same"]


def test_ids_match_whole_text_encoding(make_docs, spark, out_dir, tokenizer_path):
    texts = odd_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    write_token_files(make_docs(texts), f"{out_dir}/tokens", tokenizer_path, sequence_length=64)
    tokens = read_token_files(spark, f"{out_dir}/tokens")
    rows = {r.doc_id: r for r in tokens.collect()}
    digests = {r.doc_id: r for r in stored_token_digests(tokens).collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert rows[i].ids == ids, repr(text)[:80]
        assert (rows[i].start, digests[i].start, digests[i].n_tokens) == (start, start, len(ids))
        assert digests[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_and_missing_ids_keep_their_rows(spark, out_dir, tokenizer_path):
    docs = spark.createDataFrame([(2, "b"), (None, "x"), (2, "a"), (2, "b")], "doc_id long, text string")
    write_token_files(docs, f"{out_dir}/tokens", tokenizer_path)
    rows = sorted(read_token_files(spark, f"{out_dir}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 2, 2, 2] and [r.start for r in rows] == [0, 2, 4, 6]


def test_files_are_read_and_described_in_one_python_worker(make_docs, spark, out_dir, tokenizer_path):
    write_token_files(make_docs(["some words", None]), f"{out_dir}/tokens", tokenizer_path)
    digests = stored_token_digests(read_token_files(spark, f"{out_dir}/tokens", with_ids=False))
    assert digests._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert digests.collect() == stored_token_digests(read_token_files(spark, f"{out_dir}/tokens")).collect()


def test_empty_table(make_docs, spark, out_dir, tokenizer_path):
    write_token_files(make_docs(["x"]).limit(0), f"{out_dir}/tokens", tokenizer_path)
    assert read_token_files(spark, f"{out_dir}/tokens").count() == 0


def test_sequences_are_read_in_place(out_dir):
    n, length = 5 * SEQUENCES_PER_BATCH // 2, 8
    ids = np.arange(n * length - 3) % 60000
    path = f"{out_dir}/one.arrow"
    with open(path, "wb") as sink:
        writer = SequenceWriter(sink, length, np.dtype(np.uint16))
        for part in np.array_split(ids, 7):
            writer.append(part)
        writer.close()
    stored = SequenceFile(fs.LocalFileSystem(), path)
    for i in (0, SEQUENCES_PER_BATCH - 1, SEQUENCES_PER_BATCH, n - 1):
        allocated = pa.total_allocated_bytes()
        sequence, mask = stored.sequence(i)
        want = ids[i * length:(i + 1) * length]
        assert not sequence.flags.owndata and pa.total_allocated_bytes() == allocated
        assert sequence[:len(want)].tolist() == want.tolist()
        assert mask.to_pylist() == [j < len(want) for j in range(length)]
    assert stored.tokens(3, len(ids)).tolist() == ids[3:].tolist()


def test_words_are_encoded_like_whole_texts(tokenizer_path):
    rng = random.Random(8)
    parts = ["tion", "que", "sch", "é", "ü", "ß", "ÿ", "ñ", "x", "the", "é", "ª", "µ", "ø", "Œ", "9", "-", "|", "'s", "É", "."]
    texts = [" ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 6))) for _ in range(500)).encode() for _ in range(20)]
    with open(tokenizer_path) as file:
        definition = file.read()
    whole = Tokenizer.from_str(definition)
    ids, n_tokens = WordEncoder(definition, "uint16").encode([*texts, b"", b" \n"], 1)
    expected = [[*whole.encode(text.decode(), add_special_tokens=False).ids, 1] for text in [*texts, b"", b" \n"]]
    assert n_tokens.tolist() == [len(one) for one in expected]
    assert ids.tolist() == [i for one in expected for i in one]
