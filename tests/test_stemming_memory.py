"""Test that a batch of texts is stemmed in chunks of bounded size."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from reeltone.functions.stemming import porter_stems


@pytest.mark.parametrize("copies", [0, 1, 400])
def test_batch_is_tokenised_in_chunks(spark, monkeypatch, copies):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    texts = pa.array(
        ["the running\tfilms " * 1000, None, "", "ponies"] * copies, pa.string()
    )
    with patch.object(
        pc, "split_pattern", wraps=pc.split_pattern
    ) as mock_split_pattern:
        stems = porter_stems(texts, ["the"])
    assert stems.to_pylist() == [" ".join(["run film"] * 1000), "", "", "poni"] * copies
    assert (
        max(call.args[0].nbytes for call in mock_split_pattern.call_args_list) < 2**21
    )
