"""Test training set output and resuming after a failure, using a synthetic corpus."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reeltally.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from reeltally.llm.training_set import write_training_set
from reeltally.sources import tables
from tests.builders import collect_rows
from tests.llm.corpus import make_documents, make_prose, tokenizer_path


def save_documents(spark, directory, texts):
    tables.save(make_documents(spark, texts), str(directory / "documents.parquet"))
    return str(directory)


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 0")


def fail_midway(spark, docs, data_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("doc_id") < 3, F.col("text")).otherwise(F.raise_error("lost")),
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    texts = [make_prose(0, 50), make_prose(1, 3000), None, make_prose(3, 70)]
    data_dir = save_documents(spark, tmp_path, texts)
    output_dir = tmp_path / "set"
    with pytest.raises(PySparkException, match="lost"):
        write_training_set(
            spark,
            data_dir,
            str(output_dir),
            [("first", drop_first), ("second", fail_midway)],
        )
    assert [path.name for path in output_dir.glob("[a-z]*")] == ["first"] and not any(
        (output_dir / "_drafts").iterdir()
    )

    outputs = write_training_set(
        spark,
        data_dir,
        str(output_dir),
        [("first", fail_midway), ("second", drop_first)],
    )
    assert list(outputs) == ["first", "second", "pieces", "sequences"]
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids in collect_rows(outputs["sequences"], "sequence_id", "ids")
    }
    assert {len(ids) for ids in sequences.values()} == {4096}
    tokens_by_doc = {}
    for doc_id, _, sequence_id, offset, length in collect_rows(
        outputs["pieces"], "doc_id", "start", "sequence_id", "offset", "length"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            sequences[sequence_id][offset : offset + length].tolist()
        )
    encode = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)).encode
    assert tokens_by_doc == {
        n: [*encode(texts[n] or "", add_special_tokens=False).ids, END_OF_DOCUMENT_ID]
        for n in (1, 2, 3)
    }


def test_rejects_output_directory_with_incompatible_contents(spark, tmp_path):
    data_dir = save_documents(spark, tmp_path, [])
    output_dir = str(tmp_path / "set")
    assert [
        df.count()
        for df in write_training_set(spark, data_dir, output_dir, []).values()
    ] == [0, 0]
    for conflicting_args in [
        (data_dir, output_dir, [("first", drop_first)]),
        ("elsewhere", output_dir, []),
        (data_dir, data_dir, []),
    ]:
        with pytest.raises(ValueError, match="use a new folder"):
            write_training_set(spark, *conflicting_args)
