"""Pure-Python reference implementation of the Merkle manifest."""

from collections.abc import Sequence

from tests.llm.plain import sha256

Proof = list[tuple[str, str]]


def leaf_of(row: Sequence) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(digests: list[str]) -> tuple[str, list[Proof]]:
    """Return the root digest and each leaf's inclusion proof (its left and right siblings at every level)."""
    if len(digests) == 1:
        return digests[0], [[]]
    chunks = [digests[start : start + 16] for start in range(0, len(digests), 16)]
    root, parent_proofs = build_merkle_tree(
        [sha256("".join(chunk)) for chunk in chunks]
    )
    positions = (
        (chunk, i, proof)
        for chunk, proof in zip(chunks, parent_proofs)
        for i in range(len(chunk))
    )
    return root, [
        [("".join(chunk[:i]), "".join(chunk[i + 1 :])), *proof]
        for chunk, i, proof in positions
    ]


def compute_root_from_proof(digest: str, proof: Proof) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256(left_siblings + digest + right_siblings)
    return digest


def manifest_of(rows: Sequence[Sequence]) -> list[tuple]:
    """Return ``(row, subroot, root, proof)`` for each row. The first two fields must be the ID and the source."""
    sources = sorted(
        {row[1] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[1] == source] for source in sources]
    subtrees = [build_merkle_tree(list(map(leaf_of, group))) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (row, subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]
