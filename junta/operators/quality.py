"""Quality gates over a curated company table.

A gate counts the rows that break one rule and passes only at zero. Twelve of
the thirteen gates are row predicates, so a whole suite is one aggregate of
`count_if`s over a single scan; the key-uniqueness gate is its own grouped
aggregate, pre-aggregated per task before its shuffle.

As in SQL WHERE, a predicate that evaluates to NULL is not a violation unless
the rule names NULL explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from junta import contract as C
from junta.functions import columns as fx

PROFILES = ("contract", "strict", "ascii")


def _name_rules(profile: str) -> tuple[Column, Column]:
    name = F.col("razao_social")
    canonical_differs = name != fx.name_normalize(name)
    if profile == "contract":
        return name.isNull() | canonical_differs, name.isNull() | fx.has_bad_encoding(name)
    if profile == "strict":
        blank = name.isNull() | (name == F.lit(""))
        return blank | canonical_differs, blank
    if profile == "ascii":
        return canonical_differs, name.isNull() | fx.has_latin1_high(name)
    raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")


def row_rules(profile: str = "contract") -> dict[str, Column]:
    """Gate name -> predicate that is true on a violating row, for every row-level gate."""
    dq02, dq10 = _name_rules(profile)
    key, nature, role = F.col("cnpj_basico"), F.col("natureza_juridica"), F.col("qualificacao_responsavel")
    capital, band = F.col("capital_social"), F.col("capital_social_faixa")
    size, label = F.col("porte_codigo"), F.col("porte_descricao")
    body, present = F.col("ente_federativo"), F.col("ente_federativo_presente")
    return {
        "dq01_key_format": ~fx.fixed_digits(key, C.KEY_WIDTH),
        "dq02_name_canonical": dq02,
        "dq03_nature_format": ~fx.fixed_digits(nature, 4),
        "dq04_role_present": fx.nz(role).isNull(),
        "dq05_band_consistent": band.isNull() | ((capital >= 0) & (band != fx.numeric_banding(capital))),
        "dq06_size_domain": ~size.isin(*C.SIZE_CODES),
        "dq07_size_label_consistent": size.isin(*C.SIZE_CODES) & (label != fx.code_label_lookup(size)),
        "dq08_mei_consistent": F.col("is_mei") != fx.digit_suffix_flag(F.col("razao_social")),
        "dq10_name_encoding": dq10,
        "dq11_group_consistent": nature.isNotNull() & (F.col("natureza_juridica_grupo") != fx.prefix_group_lookup(nature)),
        "dq12_presence_consistent": present != fx.presence_flag(body),
        "dq13_timestamp_present": F.col("data_processamento").isNull(),
    }


def _long_form(wide: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    return wide.unpivot([], names, name_col, value_col)


def row_gate_counts(df: DataFrame, profile: str = "contract", gates: list[str] | None = None) -> DataFrame:
    """DF[gate, violations] for the row-level gates, from one aggregate."""
    rules = row_rules(profile)
    names = gates if gates is not None else list(rules)
    wide = df.agg(*[F.count_if(rules[g]).cast("bigint").alias(g) for g in names])
    return _long_form(wide, names, "gate", "violations")


def key_unique_count(df: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """DF[gate, violations]: surplus rows over repeated keys; NULL keys share one value."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    surplus = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("v"))
    return surplus.select(F.lit("dq09_key_unique").alias("gate"), F.col("v").alias("violations"))


def gate(df: DataFrame, name: str, profile: str = "contract") -> DataFrame:
    """One gate's DF[gate, violations]."""
    if name == "dq09_key_unique":
        return key_unique_count(df)
    return row_gate_counts(df, profile, [name])


def dq_suite(df: DataFrame, profile: str = "contract") -> DataFrame:
    """All thirteen gates: DF[gate, violations, passed], one row per gate even at zero."""
    both = row_gate_counts(df, profile).unionByName(key_unique_count(df))
    return both.select("gate", "violations", (F.col("violations") == 0).alias("passed"))


def verdict(results: DataFrame) -> DataFrame:
    """Gate results -> DF[gates, failed_gates, score, passed]."""
    return results.agg(
        F.count(F.lit(1)).cast("bigint").alias("gates"),
        F.count_if(F.col("violations") > 0).cast("bigint").alias("failed_gates"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("score"),
        F.coalesce(F.bool_and(F.col("violations") == 0), F.lit(True)).alias("passed"),
    )


def failure_details(results: DataFrame) -> DataFrame:
    """Gate results -> DF[details]: compact JSON {gate: violations} of failed gates by name."""
    failed = F.filter(
        F.array_sort(F.collect_list(F.struct("gate", "violations"))), lambda s: s["violations"] > 0
    )
    return results.agg(F.to_json(F.map_from_entries(failed)).alias("details"))


def broken_rules(profile: str = "contract", columns=C.COMPANY_COLUMNS) -> Column:
    """Names of all row gates and column-contract rules (as `column.rule`) that a row breaks, as array<string>."""
    rules = row_rules(profile) | {f"{col}.{rule}": broken for col, rule, _, broken in schema_rules(columns)}
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def judge_rows(df: DataFrame, profile: str = "contract", key: str = "cnpj_basico") -> DataFrame:
    """The distinct rows of `df` with `broken_rules`, empty for rows fit to publish.

    Rows that break no rule of their own but share their key with another such row break `dq09_key_unique`.
    """
    judged = df.distinct().withColumn("broken_rules", broken_rules(profile))
    clean = judged.filter(F.size("broken_rules") == 0)
    shared = clean.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    marked = judged.join(shared, key, "left")
    clash = (F.size("broken_rules") == 0) & F.col("_n").isNotNull()
    rules = F.when(clash, F.array(F.lit("dq09_key_unique"))).otherwise(F.col("broken_rules"))
    return marked.select(*df.columns, rules.alias("broken_rules"))


def volume_status(total: Column, lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> Column:
    return (
        F.when(total == 0, F.lit(C.STATUS_EMPTY))
        .when(total < lo, F.lit(C.STATUS_TOO_FEW))
        .when(total > hi, F.lit(C.STATUS_TOO_MANY))
        .otherwise(F.lit(C.VOLUME_OK))
    )


def volume_sanity(df: DataFrame, lo: int = C.VOLUME_LO, hi: int = C.VOLUME_HI) -> DataFrame:
    total = df.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return total.select("total", volume_status(F.col("total"), lo, hi).alias("status"))


def distinct_key_count(df: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """DF[rows, distinct_keys, null_keys]; keys compare exactly."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(key).cast("bigint").alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).cast("bigint").alias("null_keys"),
    )


def schema_rules(columns=C.COMPANY_COLUMNS) -> list[tuple[str, str, int | None, Column]]:
    """(column, rule, max_length, violating predicate) for every column-contract rule."""
    rules: list[tuple[str, str, int | None, Column]] = []
    for c in columns:
        if not c.nullable:
            rules.append((c.name, "not_null", None, F.col(c.name).isNull()))
    for c in columns:
        if c.max_length is not None:
            rules.append((c.name, "max_length", c.max_length, F.length(c.name) > c.max_length))
    return rules


def schema_enforce(df: DataFrame, columns=C.COMPANY_COLUMNS) -> DataFrame:
    """DF[column, rule, max_length, violations] over the column contract, from one aggregate."""
    rules = schema_rules(columns)
    wide = df.agg(*[F.count_if(p).cast("bigint").alias(f"r{i}") for i, (_, _, _, p) in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(col).alias("column"), F.lit(rule).alias("rule"),
                 F.lit(width).cast("int").alias("max_length"), F.col(f"r{i}").alias("violations"))
        for i, (col, rule, width, _) in enumerate(rules)
    ])
    return wide.select(F.inline(entries))


class ContractViolation(RuntimeError):
    """Raised when a table breaks the column contract; the target is left unchanged."""


def require_contract(df: DataFrame, columns=C.COMPANY_COLUMNS) -> DataFrame:
    """Fail when any column-contract rule is broken; returns the rule report otherwise."""
    report = schema_enforce(df, columns)
    broken = [r for r in report.filter(F.col("violations") > 0).collect()]
    if broken:
        detail = ", ".join(f"{r['column']}.{r['rule']}={r['violations']}" for r in broken)
        raise ContractViolation(f"column contract broken: {detail}")
    return report


def contract_metrics(columns=C.COMPANY_COLUMNS) -> list[Column]:
    """Aggregates for DataFrame.observe: the row count and one violation count per contract rule."""
    rules = schema_rules(columns)
    return [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(p).alias(f"{col}.{rule}") for col, rule, _, p in rules
    ]


def raise_on_violations(metrics: Mapping[str, int]) -> None:
    """Raise ContractViolation when any observed rule count (see contract_metrics) is above 0."""
    broken = {k: v for k, v in metrics.items() if k != "rows" and v}
    if broken:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(broken.items()))
        raise ContractViolation(f"column contract broken: {detail}")
