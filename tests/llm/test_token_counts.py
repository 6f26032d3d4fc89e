"""Test per-document token counts on flat files of synthetic token IDs with varying block sizes."""

import numpy as np
import pytest

from tests.support import collect_tuples
from threadtally.llm.token_counts import count_tokens

EOS_TOKEN_ID = 0x0101


def collect_counts(counts_df):
    file_name_expr = "substring_index(file, '/', -1)"
    return sorted(
        collect_tuples(
            counts_df.selectExpr(
                file_name_expr, "ordinal", "start", "n_tokens", "terminated"
            )
        )
    )


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 16), (">u4", 1 << 20)]
)
def test_counts_tokens_across_block_boundaries(spark, tmp_path, dtype, block_tokens):
    tokens_dir = tmp_path / "100% of the tokens"
    tokens_dir.mkdir()
    expected = []
    for name, lengths in {
        "a.bin": [0, 14, 16, 0, 0, 100, 3],
        "b.bin": [15, 15, 1],
    }.items():
        tokens = []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(tokens), length, True))
            # A read misaligned by one byte would decode these two IDs as the EOS token.
            tokens += [*np.resize([0x0100, 0x0001], length), EOS_TOKEN_ID]
        np.array(tokens, dtype).tofile(tokens_dir / name)
    assert (
        collect_counts(
            count_tokens(spark, str(tokens_dir), EOS_TOKEN_ID, dtype, block_tokens)
        )
        == expected
    )


def test_handles_truncated_empty_and_large_files(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([5, EOS_TOKEN_ID, 6, 7], "<u2").tobytes() + b"\x01"
    )
    (tmp_path / "empty.bin").write_bytes(b"")
    (tmp_path / "half.bin").write_bytes(b"\x01")
    np.zeros(3_000_000, "<u2").tofile(tmp_path / "long.bin")
    assert collect_counts(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, block_tokens=1 << 18)
    ) == [
        ("cut.bin", 0, 0, 1, True),
        ("cut.bin", 1, 2, 2, False),
        ("long.bin", 0, 0, 3_000_000, False),
    ]


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert collect_counts(count_tokens(spark, str(tmp_path), EOS_TOKEN_ID)) == []


def test_rejects_eos_token_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="can't occur"):
        count_tokens(spark, str(tmp_path), 100_257)
