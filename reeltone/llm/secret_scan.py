"""Incremental secret scanning across all versions of all files, deduplicated by content.

Each version's text is a *blob*, identified by its SHA-256 hash. A *ledger* directory records which rule
versions each blob has been scanned with, along with the findings. A run scans only the (blob, rule
version) pairs missing from the ledger, appends the results as one atomic increment, and joins the
findings back to every version. The ledger stores offsets, never the secrets themselves.
"""

import functools
import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from reeltone import storage
from reeltone.llm.batches import map_chunks
from reeltone.llm.tables import SideTable, sanitise_utf8

REDACTED = "[REDACTED]"

_INCREMENT_PREFIX = "scan-"
_LEDGER_FIELDS = "blob binary, rule_versions array<string>, findings array<struct<rule_version:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A regex rule that flags ``group`` of each leftmost, non-overlapping match if it has at least ``min_length`` characters.

    The pattern must be valid in both Python and RE2, which is used to prefilter texts with no match.
    Character classes and case folding are ASCII-only. A finding spans the secret, or the entire match
    if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @functools.cached_property
    def version(self) -> str:
        """A fingerprint of the rule, so that editing the rule automatically triggers a rescan of existing blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        span_group = 0 if self.whole_match else self.group
        return [
            match.span(span_group)
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,})", 1),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,})",
    ),
    Rule("bearer", r"(?i)\bauthorization:\x20*bearer\x20+([\w.~+/=-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s:/@]{3,})@", 1),
)
# Reports cover the whole assignment, including the name, whereas redaction removes only the value.
REPORT_RULES = tuple(
    replace(rule, whole_match=True) if rule.kind == "assign" else rule for rule in RULES
)


def find_secrets(
    versions: DataFrame,
    ledger: str | None = None,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each input row's ``keys``, such as a path and a commit, and the ``findings`` in its ``text``.

    Each finding is a ``kind, start, end`` struct, with code point offsets and an exclusive end. Findings
    are sorted by start, then by rule order. A null text is treated as empty and has no findings. Keys may
    be null or duplicated, and other columns are ignored. Without a ``ledger`` directory, no state is
    persisted between runs.
    """
    blob_refs, blob_findings = _scan_new_blobs(versions, ledger, keys, rules)
    with_findings = blob_findings.join_to(blob_refs, ["blob"], "left", uses="n_copies")
    return with_findings.select(
        "place.*", coalesce("findings", array()).alias("findings")
    )


def redact_secrets(
    versions: DataFrame,
    ledger: str | None = None,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects in ``text`` with ``REDACTED``, preserving all rows and columns.

    Overlapping findings are merged into one placeholder. Null texts and texts without findings are unchanged.
    """
    _, blob_findings = _scan_new_blobs(versions, ledger, keys, rules)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [_redact_spans(text, spans) if spans else None for text, spans in pairs],
            texts.type,
        )

    with_findings = blob_findings.join_to_texts(
        versions.select(struct("*").alias("row"), _blob_hash()),
        ["blob"],
        "left",
        uses="n_copies",
    )
    affected_text = when(col("findings").isNotNull(), make_valid_utf8("row.text"))
    redacted_text = coalesce(redact_texts(affected_text, "findings"), "row.text")
    return with_findings.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger, with one row per blob scan: ``blob``, the ``rule_versions`` applied and their ``findings``."""
    increments = [
        name
        for name in storage.list_child_names(spark, ledger)
        if name.startswith(_INCREMENT_PREFIX)
    ]
    return spark.read.schema(_LEDGER_FIELDS).parquet(
        *(f"{ledger}/{name}" for name in increments)
    )


def _blob_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")


def _scan_new_blobs(
    versions: DataFrame, ledger: str | None, keys: Sequence[str], rules: Sequence[Rule]
) -> tuple[DataFrame, SideTable]:
    """Scan pending blobs and update the ledger. Return each row's ``place, blob`` and the non-empty findings per blob."""
    spark = versions.sparkSession
    ledger = ledger or storage.scratch_path(spark, "ledger")
    hashed_texts = versions.select(struct(*keys).alias("place"), _blob_hash(), "text")
    hashed_texts = hashed_texts.withColumn("row_hash", xxhash64("place", "blob"))
    blob_refs = storage.materialize(hashed_texts.drop("text"))
    blobs = storage.materialize(
        _find_pending_rules(blob_refs, read_ledger(spark, ledger), rules)
    )
    if not blobs.where(size("due") > 0).isEmpty():
        texts = _get_texts_to_scan(hashed_texts, blob_refs, blobs, len(rules)).select(
            "blob", sanitise_utf8("text"), "due"
        )
        new_entries = map_chunks(
            texts, "text", functools.partial(_scan, rules), _LEDGER_FIELDS
        )
        storage.write_atomically(
            spark,
            f"{ledger}/{_INCREMENT_PREFIX}{uuid.uuid4().hex}",
            new_entries.write.parquet,
        )
    findings = _get_current_findings(read_ledger(spark, ledger), rules).join(
        blobs.select("blob", "n_copies"), "blob"
    )
    return blob_refs.drop("row_hash"), SideTable.of(findings)


def _find_pending_rules(
    blob_refs: DataFrame, ledger_entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each blob's ``n_copies``, the hash of the row to scan (``holder``) and the pending rule indices (``due``)."""
    blobs = blob_refs.groupBy("blob").agg(
        count("*").alias("n_copies"), F.min("row_hash").alias("holder")
    )
    applied_rules = ledger_entries.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("known")
    )
    applied_flags = [
        coalesce(array_contains("known", rule.version), lit(False)) for rule in rules
    ]
    pending_rules = array_compact(
        array(
            *(
                when(~is_applied, rule_index)
                for rule_index, is_applied in enumerate(applied_flags)
            )
        )
    )
    return blobs.join(applied_rules, "blob", "left").select(
        "blob", "n_copies", "holder", pending_rules.alias("due")
    )


def _get_texts_to_scan(
    hashed_texts: DataFrame, blob_refs: DataFrame, blobs: DataFrame, n_rules: int
) -> DataFrame:
    """Return one ``blob, text, due`` row for each blob with pending rules.

    An incremental run has few rows to scan, while an initial run has few to skip. The texts are joined
    to the smaller of these two sets, so they are shuffled only if both are large.
    """
    is_pending = size("due") > 0
    is_new = size("due") == n_rules
    n_pending, n_overrides = blobs.agg(
        count_if(is_pending), F.sum("n_copies") - count_if(is_new)
    ).first()
    if n_pending <= n_overrides:
        rows_to_scan = SideTable.of(
            blobs.where(is_pending).select(
                "blob", col("holder").alias("row_hash"), "due"
            )
        )
        return rows_to_scan.join_to_texts(hashed_texts, ["blob", "row_hash"]).select(
            "blob", "text", "due"
        )
    scanned_or_duplicated = SideTable.of(blobs.where(~is_new | (col("n_copies") > 1)))
    row_pending_rules = (
        when(col("row_hash") == col("holder"), col("due"))
        .otherwise(array())
        .alias("due")
    )
    overrides = (
        scanned_or_duplicated.join_to(blob_refs, ["blob"], uses="n_copies")
        .select("blob", "row_hash", row_pending_rules)
        .distinct()
    )
    with_overrides = SideTable.of(overrides).join_to_texts(
        hashed_texts, ["blob", "row_hash"], "left"
    )
    return with_overrides.select(
        "blob", "text", coalesce("due", lit(list(range(n_rules)))).alias("due")
    ).where(is_pending)


def _scan(rules: Sequence[Rule], rows: pa.RecordBatch) -> dict:
    texts, pending_rules = rows["text"], rows["due"]
    row_indices = pending_rules.value_parent_indices().to_numpy()
    rule_indices = pending_rules.flatten().to_numpy()
    findings = [[] for _ in range(len(rows))]
    combined_pattern = "|".join(
        f"(?:{rules[rule_index].pattern})" for rule_index in np.unique(rule_indices)
    )
    is_candidate = np.asarray(pc.match_substring_regex(texts, combined_pattern))[
        row_indices
    ]
    for row, rule_index in zip(
        row_indices[is_candidate].tolist(), rule_indices[is_candidate].tolist()
    ):
        findings[row] += [
            (rules[rule_index].version, *span)
            for span in rules[rule_index].spans(texts[row].as_py())
        ]
    rule_versions = [
        [rules[rule_index].version for rule_index in indices]
        for indices in pending_rules.to_pylist()
    ]
    return {"blob": rows["blob"], "rule_versions": rule_versions, "findings": findings}


def _get_current_findings(
    ledger_entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return ``blob, findings`` for the given rules only, deduplicating findings recorded more than once."""
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kinds = lit([rule.kind for rule in rules])
    sorted_findings = transform(
        sort_array(collect_set(struct("start", "place", "end"))),
        lambda span: struct(
            get(kinds, span.place - 1).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans = (
        ledger_entries.select("blob", inline("findings"))
        .withColumn("place", rule_position)
        .where("place > 0")
    )
    return spans.groupBy("blob").agg(sorted_findings.alias("findings"))


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], REDACTED]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
