"""Merkle manifest for a dataset: a root hash that commits to every row, plus a compact inclusion proof per row.

Each row is a leaf. The rows of each *section* (for example, a language) form a tree ordered by ID, and the sections'
``subroot`` hashes form the top-level tree that yields the ``root``. Hashes are lowercase hex SHA-256, and a parent is
the hash of its children's concatenated hex strings. Text is read once for hashing; only IDs and hashes are shuffled.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.literals import quote_identifier
from lapsewatch.llm.corpus import only, store
from lapsewatch.llm.merkle import TreeShape, build_trees, root_from_proof, proof_at
from lapsewatch.operators.joins import join_lookup_tables
from lapsewatch.session import checkpoint, create_local_df, estimate_task_count

_LAYOUT_SCHEMA = (
    "fields array<string>, section string, shape struct<fanout int, part_levels int>"
)


@dataclass(frozen=True)
class Layout:
    """Manifest configuration: the ordered ``fields`` hashed into each leaf, the section column and the tree shape."""

    fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    section: str = "lang"
    shape: TreeShape = TreeShape()

    def leaves(self, docs: DataFrame) -> DataFrame:
        """Hash each row into a leaf, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
        values = [F.col(quote_identifier(name)).cast("string") for name in self.fields]
        encoded = (
            F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
            for value in values
        )
        # The prefix preserves section order and reserves the empty string for null, which sorts first.
        group = F.coalesce(
            F.concat(F.lit("+"), F.col(quote_identifier(self.section))), F.lit("")
        )
        key = F.col("doc_id").cast("long")
        leaf = F.sha2(F.concat(*encoded), 256)
        return docs.select(group.alias("group"), key.alias("key"), leaf.alias("leaf"))


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle trees, split into bounded-size ``parts`` that can each build their own leaves' proofs."""

    parts: DataFrame
    layout: Layout

    @classmethod
    def of(cls, docs: DataFrame, layout: Layout = Layout()) -> Manifest:
        """Build a manifest with one leaf per row, regardless of nulls or text length. Extra columns are ignored.

        Null IDs sort first, and rows with duplicate IDs are ordered by hash. Sections are ordered by their UTF-8
        bytes, nulls first. An incomplete sibling group is hashed as usual, even if it has only one node, but a
        section's only leaf is its subroot and a dataset's only subroot is its root. Empty input has no parts or root.
        """
        parts = build_trees(checkpoint(layout.leaves(docs)), layout.shape)
        subroots = parts.filter("part = 0").selectExpr(
            "'' AS group", "group AS key", "root AS leaf"
        )
        top_tree = _with_proofs(
            build_trees(checkpoint(subroots), layout.shape), layout.shape
        )
        top_proofs = checkpoint(
            top_tree.selectExpr("key AS group", "proof AS top_proof", "root")
        )
        joined = join_lookup_tables(
            parts.withColumnRenamed("root", "subroot"), [top_proofs], ["part"]
        )
        return cls(
            joined.withColumn("upper_proof", F.concat("upper_proof", "top_proof")).drop(
                "top_proof"
            ),
            layout,
        )

    def write(self, path: str) -> Manifest:
        """Write the manifest to a new directory, using about 70 bytes per row."""
        parts = store(self.parts, f"{path}/parts")
        create_local_df(
            parts.sparkSession, [asdict(self.layout)], _LAYOUT_SCHEMA
        ).write.parquet(f"{path}/layout")
        return Manifest(parts, self.layout)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        fields, section, shape = spark.read.parquet(f"{path}/layout").first()
        return cls(
            spark.read.parquet(f"{path}/parts"),
            Layout(tuple(fields), section, TreeShape(*shape)),
        )

    def sections(self) -> DataFrame:
        """Return the summary to publish: each ``section`` with its ``n_rows``, ``subroot`` and the shared ``root``."""
        section_expr = "IF(group = '', NULL, substring(group, 2)) AS section"
        return self.parts.filter("part = 0").selectExpr(
            section_expr, "size AS n_rows", "subroot", "root"
        )

    def proofs(self) -> DataFrame:
        """Return one row per leaf with ``doc_id``, ``leaf``, ``proof``, ``subroot`` and ``root``."""
        return (
            _with_proofs(self.parts, self.layout.shape)
            .withColumnRenamed("key", "doc_id")
            .drop("asked")
        )

    def proofs_of(self, doc_ids: DataFrame) -> DataFrame:
        """Build ``proofs`` only for the given ``doc_id`` values. Null and unknown IDs are skipped."""
        positions = self.parts.selectExpr(
            "group", "part", "posexplode(keys) AS (place, doc_id)"
        )
        matched = only(
            positions, doc_ids.selectExpr("CAST(doc_id AS BIGINT) AS doc_id").distinct()
        )
        requests = matched.groupBy("group", "part").agg(
            F.expr("collect_list(struct(place)) AS places")
        )
        proofs = _with_proofs(
            self.parts.join(requests.hint("merge"), ["group", "part"]),
            self.layout.shape,
            "places",
        )
        return proofs.withColumnRenamed("key", "doc_id").drop("asked")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify a copy of the dataset, returning ``proofs`` plus ``folded_root``, ``verified`` and ``status``.

        ``folded_root`` is recomputed from the copy's row and the stored sibling hashes. If it matches the root, the
        row is ``verified`` and its status is ``intact``. Otherwise it is ``altered``, ``missing`` from the copy, or
        ``added`` to it; added rows have no proof. Rows with duplicate IDs are matched in hash order.
        """
        rank_template = "row_number() OVER (PARTITION BY named ORDER BY {}) AS nth"
        expected = self.parts.selectExpr(
            "group", "part", "posexplode(keys) AS (place, key)"
        )
        expected = expected.selectExpr("struct(key) AS named", "group", "part", "place")
        actual = self.layout.leaves(docs).selectExpr(
            "struct(key) AS named", "group", "leaf AS claimed"
        )
        joined = checkpoint(
            expected.selectExpr("*", rank_template.format("group, part, place")).join(
                actual.selectExpr(
                    "named", "claimed", rank_template.format("group, claimed")
                ),
                ["named", "nth"],
                "full",
            )
        )
        # Shuffle the copy's leaf hashes by part to avoid shuffling proofs, which are about 20 times larger.
        partitioned = joined.filter("part IS NOT NULL").repartition(
            estimate_task_count(joined), "group", "part"
        )
        requests = partitioned.groupBy("group", "part").agg(
            F.expr("collect_list(struct(place, claimed)) AS claims")
        )
        proofs = _with_proofs(
            self.parts.join(requests.hint("merge"), ["group", "part"]),
            self.layout.shape,
            "claims",
        )
        recomputed = proofs.selectExpr(
            "* EXCEPT (asked)",
            f"{root_from_proof('asked.claimed', 'proof')} AS folded_root",
        )
        status_expr = """CASE WHEN root IS NULL THEN 'added' WHEN folded_root IS NULL THEN 'missing'
            WHEN folded_root = root THEN 'intact' ELSE 'altered' END"""
        return (
            recomputed.unionByName(
                joined.filter("part IS NULL").select("named.key"),
                allowMissingColumns=True,
            )
            .withColumnRenamed("key", "doc_id")
            .selectExpr(
                "*",
                "(folded_root = root) IS TRUE AS verified",
                f"{status_expr} AS status",
            )
        )


def verify_inclusion(
    docs: DataFrame, proofs: DataFrame, root: str, layout: Layout = Layout()
) -> DataFrame:
    """Verify rows against a published ``root`` using untrusted ``proofs``, without a manifest.

    Returns ``doc_id``, ``leaf``, ``n_rows`` and ``verified`` for each distinct row. A row is verified if any proof
    for its leaf reproduces the root, which proves membership but not the number of occurrences. Null, malformed and
    duplicate proofs are tolerated, extra columns are ignored, and empty input returns no rows.
    """
    # Accept only hex digests in proof steps. Otherwise a forged leaf quoted in a document could hash to that document's leaf.
    sides = ("step.before", "step.after")
    is_valid_step = " AND ".join(
        f"length({side}) % 64 = 0 AND NOT {side} RLIKE '[^0-9a-f]'" for side in sides
    )
    well_formed = proofs.select("leaf", "proof").filter(
        f"forall(proof, step -> {is_valid_step})"
    )
    verified = (
        well_formed.filter(F.expr(root_from_proof("leaf", "proof")) == root)
        .selectExpr("leaf", "true AS verified")
        .distinct()
    )
    leaf_counts = (
        layout.leaves(docs).groupBy("key", "leaf").agg(F.count("*").alias("n_rows"))
    )
    joined = leaf_counts.join(verified.hint("merge"), "leaf", "left")
    return joined.selectExpr(
        "key AS doc_id", "leaf", "n_rows", "verified IS TRUE AS verified"
    )


def _with_proofs(
    parts: DataFrame, shape: TreeShape, requests_expr: str | None = None
) -> DataFrame:
    """Return ``key``, ``leaf`` and ``proof`` for each requested leaf, or for all leaves by default.

    ``requests_expr`` is SQL for an array of structs whose ``place`` field is the leaf's index within the part.
    Proofs are built before exploding a part to avoid copying its levels for every leaf.
    """
    requests_expr = requests_expr or "transform(keys, (key, place) -> struct(place))"
    proof_expr = proof_at("item.place", shape)
    entry_expr = f"struct(keys[item.place] AS key, levels[0][item.place] AS leaf, {proof_expr} AS proof, item AS asked)"
    root_cols = (name for name in ("subroot", "root") if name in parts.columns)
    return parts.selectExpr(
        f"inline(transform({requests_expr}, item -> {entry_expr}))", *root_cols
    )
