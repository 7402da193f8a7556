from __future__ import annotations

import glob
import os
import tempfile
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillroll.llm import queries, token_files

WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")

# Made-up texts with accents in both forms, other scripts, odd white space and signs.
TEXTS = [
    "Don't STOP, it's the word's end.",
    None,
    "",
    " \n\t ",
    "ÅNGSTRÖM Ångström H̱ İstanbul Σίσυφος ΟΔΟΣ",
    "no break space\x1cfile\x85next",
    "日本語のテキスト 한국어 123 4,5 <tag> ... !? a.b,c. ''s 'Tis x'll.",
    "the same text",
    "the same text",
    "long " * 300_000 + "x" * 5000,
]


def _write(spark, rows, schema="doc_id long, text string"):
    folder = tempfile.mkdtemp(prefix="tokens-") + "/files"
    token_files.write_tokens(spark.createDataFrame(rows, schema), WORDS, 1, folder)
    return folder


def test_ids_come_back_in_document_order(spark):
    rows = [(100 - i, text) for i, text in enumerate(TEXTS)]
    folder = _write(spark, rows)
    tokens = token_files.read_tokens(spark, folder)
    found = {r.doc_id: r for r in tokens.collect()}
    sums = {r.doc_id: r.ids_crc32 for r in token_files.with_checksums(tokens).collect()}
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[doc_id].start, found[doc_id].n_tokens, list(found[doc_id].tokens)) == (start, len(ids), ids)
        assert sums[doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_rows_without_id_repeated_rows_and_extra_columns(spark):
    rows = [(None, "b", 7), (3, "a", 7), (3, "a", 7), (3, None, 7)]
    folder = _write(spark, rows, "doc_id long, text string, shard int")
    found = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.read_tokens(spark, folder).collect())
    assert found[0] == (0, None, 2) and [r[1] for r in found[1:]] == [3, 3, 3]
    assert sorted(r[2] for r in found) == [1, 2, 2, 2]


def test_an_empty_table_has_no_documents(spark):
    folder = _write(spark, [])
    assert token_files.with_checksums(token_files.read_tokens(spark, folder)).count() == 0


def test_files_can_be_read_in_part(spark):
    folder = _write(spark, [(i, f"word{i} and more") for i in range(5000)])
    file = pq.ParquetFile(sorted(glob.glob(f"{folder}/*.parquet"))[0]).metadata.row_group(0)
    columns = {file.column(i).path_in_schema: file.column(i) for i in range(file.num_columns)}
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert columns["doc_id"].encodings == ("DELTA_BINARY_PACKED",)
    assert all(c.has_offset_index and c.has_column_index for name, c in columns.items() if name != "tokens.list.element")
    plan = token_files.read_tokens(spark, folder).where("doc_id = 17").select("start", "n_tokens")._jdf.queryExecution().toString()
    assert "GreaterThan" not in plan and "EqualTo(doc_id,17)" in plan and "tokens:array" not in plan.split("Physical Plan")[1]


def test_a_tokenizer_that_keeps_white_space_is_refused(spark):
    with open(os.path.join(os.path.dirname(WORDS), "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    with pytest.raises(ValueError, match="white space"):
        token_files._Encoder(definition)


def test_query_covers_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    found = queries.tokenized_documents(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert all(a.start + a.n_tokens == b.start for a, b in zip(found, found[1:]))
