"""KEEL-style dataset files, one line per row of a ``(path, line_no, value)``
table; each path is one dataset.

A file starts with a header: ``@relation NAME``, ``@attribute NAME TYPE
[lo, hi]`` or ``@attribute NAME {v1, v2, ...}`` lines (one column each, in
line order), ``@inputs`` and ``@outputs`` name lists and ``@data``. Every
line not starting with '@' is a data line: comma-separated numbers whose last
value is the label.

Headers are small, so each file's header is reduced to one summary row in a
single aggregation pass; that summary is broadcast to the data lines, which
are parsed and validated where they lie. A file holding a third of all lines
therefore never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trellis.functions.numbers import NUMBER, all_finite, parse_decimal

ATTRIBUTE = "@attribute"
INPUTS = "@inputs"
OUTPUTS = "@outputs"
RELATION = "@relation "


# -- sections ---------------------------------------------------------------

def section_of(value: Column) -> Column:
    """'attribute', 'inputs', 'outputs', 'data', or null for other '@' lines
    (such as '@relation' and '@data'). Case-sensitive, no trimming."""
    return (F.when(value.startswith(ATTRIBUTE), F.lit("attribute"))
            .when(value.startswith(INPUTS), F.lit("inputs"))
            .when(value.startswith(OUTPUTS), F.lit("outputs"))
            .when(~value.startswith("@"), F.lit("data")))


def route_sections(lines: DataFrame) -> DataFrame:
    """Every line tagged with its section; other header lines are dropped:
    line_id, path, line_no, section, value."""
    return (lines.withColumn("section", section_of(F.col("value")))
            .where(F.col("section").isNotNull())
            .select("line_id", "path", "line_no", "section", "value"))


# -- attributes -------------------------------------------------------------

def _attribute_fields(value: Column) -> dict[str, Column]:
    """Parse one '@attribute' line into name, raw_name, kind, domain, lo, hi."""
    rest = F.when(value.startswith(ATTRIBUTE + " "), F.substring(value, len(ATTRIBUTE) + 2, 1 << 30)) \
        .otherwise(F.substring(value, len(ATTRIBUTE) + 1, 1 << 30))
    is_set = F.instr(value, "{") > 0
    is_range = ~is_set & (F.instr(value, "[") > 0)
    kind = F.when(is_set, F.lit("set")).when(is_range, F.lit("range")).otherwise(F.lit("none"))
    raw_name = (F.when(is_set, F.substring_index(rest, "{", 1))
                .when(is_range, F.substring_index(rest, "[", 1))
                .otherwise(rest))
    # Domain text: between '{' and the next '}', else between '[' and the
    # next ']'; null when the closing bracket is missing.
    inner = (F.when(is_set & value.rlike(r"\{[^}]*\}"), F.regexp_extract(value, r"\{([^}]*)\}", 1))
             .when(is_range & value.rlike(r"\[[^\]]*\]"), F.regexp_extract(value, r"\[([^\]]*)\]", 1)))
    items = F.transform(F.split(inner, ",", -1), lambda s: parse_decimal(F.trim(s)))
    domain = F.when(F.forall(items, lambda x: x.isNotNull()), items)
    name = F.try_element_at(F.filter(F.split(raw_name, " ", -1), lambda w: w != ""), F.lit(1))
    return {
        "raw_name": raw_name,
        "name": name,
        "kind": kind,
        "domain": domain.cast(T.ArrayType(T.DoubleType())),
        "lo": F.array_min(domain),
        "hi": F.array_max(domain),
    }


def _role_names(value: Column) -> tuple[Column, Column]:
    """(role, names) for '@inputs ' / '@outputs ' lines, else nulls."""
    role = (F.when(value.startswith(INPUTS + " "), F.lit("inputs"))
            .when(value.startswith(OUTPUTS + " "), F.lit("outputs")))
    rest = F.when(role == "inputs", F.substring(value, len(INPUTS) + 2, 1 << 30)) \
        .when(role == "outputs", F.substring(value, len(OUTPUTS) + 2, 1 << 30))
    return role, F.split(rest, ", ", -1)


def attribute_table(lines: DataFrame) -> DataFrame:
    """One row per '@attribute' line: path, position (1-based by line_no
    within the file), name, raw_name, kind, domain, lo, hi."""
    value = F.col("value")
    f = _attribute_fields(value)
    attrs = (lines.where(value.startswith(ATTRIBUTE))
             .select("path", F.struct(F.col("line_no"), *[c.alias(k) for k, c in f.items()]).alias("a")))
    per_file = attrs.groupBy("path").agg(F.sort_array(F.collect_list("a")).alias("attrs"))
    return (per_file.select("path", F.posexplode("attrs").alias("i", "a"))
            .select("path", (F.col("i") + 1).cast("int").alias("position"),
                    "a.name", "a.raw_name", "a.kind", "a.domain", "a.lo", "a.hi"))


def role_table(lines: DataFrame) -> DataFrame:
    """Declared input and output names in order: path, role, position, name.

    Lines of one role append in line order; names are split on ', ' exactly
    and recorded unchanged (they never choose the label)."""
    role, names = _role_names(F.col("value"))
    per_line = (lines.select("path", "line_no", role.alias("role"), names.alias("names"))
                .where(F.col("role").isNotNull()))
    per_role = (per_line.groupBy("path", "role")
                .agg(F.sort_array(F.collect_list(F.struct("line_no", "names"))).alias("ls")))
    return (per_role.select("path", "role",
                            F.posexplode(F.flatten(F.transform("ls", lambda s: s["names"])))
                            .alias("i", "name"))
            .select("path", "role", (F.col("i") + 1).cast("int").alias("position"), "name"))


# -- header summary -----------------------------------------------------------

def header_summary(lines: DataFrame) -> DataFrame:
    """One row per file from a single aggregation over its lines.

    Columns: path, relation, n_attributes, n_inputs, n_outputs, n_data_lines,
    usable (at least one attribute and every attribute has a numeric domain),
    ok (usable and every attribute has lo < hi), problem (null when ok),
    lo, hi (ARRAY<DOUBLE>, one per attribute in order), names.
    """
    value = F.col("value")
    f = _attribute_fields(value)
    is_attr = value.startswith(ATTRIBUTE)
    role, names = _role_names(value)
    attr = F.when(is_attr, F.struct(F.col("line_no"), *[c.alias(k) for k, c in f.items()]))
    rel = F.when(value.startswith(RELATION),
                 F.struct(F.col("line_no"), F.substring(value, len(RELATION) + 1, 1 << 30).alias("r")))
    agg = lines.groupBy("path").agg(
        F.sort_array(F.collect_list(attr)).alias("attrs"),
        F.sort_array(F.collect_list(rel)).alias("rels"),
        F.sum(F.when(role == "inputs", F.size(names)).otherwise(0)).alias("n_inputs"),
        F.sum(F.when(role == "outputs", F.size(names)).otherwise(0)).alias("n_outputs"),
        F.count_if(~value.startswith("@")).alias("n_data_lines"),
    )
    attrs = F.col("attrs")
    n_attr = F.size(attrs)
    usable = (n_attr > 0) & F.forall(attrs, lambda a: a["domain"].isNotNull())
    ok = usable & F.forall(attrs, lambda a: a["lo"] < a["hi"])
    bad = F.filter(attrs, lambda a: a["domain"].isNull() | ~(a["lo"] < a["hi"]))
    first_bad = F.try_element_at(bad, F.lit(1))
    why = (F.when(first_bad["kind"] == "none", F.lit("no domain"))
           .when(first_bad["domain"].isNull(), F.lit("non-numeric domain"))
           .otherwise(F.lit("equal bounds")))
    problem = (F.when(n_attr == 0, F.lit("no attributes"))
               .when(~ok, F.concat(F.lit("attribute "), F.coalesce(first_bad["name"], F.lit("?")),
                                   F.lit(": "), why)))
    return agg.select(
        "path",
        F.try_element_at(F.col("rels"), F.lit(1))["r"].alias("relation"),
        n_attr.cast("long").alias("n_attributes"),
        F.col("n_inputs").cast("long").alias("n_inputs"),
        F.col("n_outputs").cast("long").alias("n_outputs"),
        F.col("n_data_lines").cast("long").alias("n_data_lines"),
        usable.alias("usable"),
        ok.alias("ok"),
        problem.alias("problem"),
        F.transform(attrs, lambda a: a["lo"]).alias("lo"),
        F.transform(attrs, lambda a: a["hi"]).alias("hi"),
        F.transform(attrs, lambda a: a["name"]).alias("names"),
    )


def _with_header(data: DataFrame, header: DataFrame) -> DataFrame:
    # One row per file: Spark broadcasts it while it is small, and splits the
    # lines of a file that holds a third of all when it is not.
    return data.join(header, "path")


# -- data rows ----------------------------------------------------------------

# A data row: plain decimals separated by commas, spaces around each allowed.
_ROW = rf"^ *{NUMBER} *(, *{NUMBER} *)*\z"


def parse_data_fields(value: Column) -> Column:
    """ARRAY<DOUBLE> of a data line's fields, or null when the line is not a
    row of finite plain decimals. Fields are split on ',' with trailing
    empty fields dropped and spaces around each field ignored. One anchored
    regex validates the line and a plain array cast converts it."""
    stripped = F.regexp_replace(value, r",+\z", "")
    vals = F.when(stripped.rlike(_ROW),
                  F.split(F.regexp_replace(stripped, " ", ""), ",", -1).cast("array<double>"))
    return F.when(all_finite(vals), vals)


def data_lines(lines: DataFrame, header: DataFrame) -> DataFrame:
    """Every data line with its parse and header facts: path, line_no,
    line_id, value, vals, row_ok (all fields finite and one per attribute),
    usable, ok, lo, hi."""
    value = F.col("value")
    parsed = (lines.where(~value.startswith("@"))
              .withColumn("vals", parse_data_fields(value)))
    joined = _with_header(parsed, header.select("path", "n_attributes", "usable", "ok", "lo", "hi"))
    row_ok = F.coalesce(F.size("vals") == F.col("n_attributes"), F.lit(False))
    return joined.withColumn("row_ok", row_ok)


def dataset_rows(lines: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Valid data rows of files with a usable header: path, line_no, vals."""
    header = header_summary(lines) if header is None else header
    return (data_lines(lines, header).where(F.col("usable") & F.col("row_ok"))
            .select("path", "line_no", "vals"))


def normalize_rows(lines: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Valid rows of files whose header is ok, each value mapped to
    (v - lo) / (hi - lo) by the declared bounds of its column, unclamped:
    path, line_no, line_id, normalized."""
    header = header_summary(lines) if header is None else header
    rows = data_lines(lines, header).where(F.col("ok") & F.col("row_ok"))
    # Spark may work this out before it drops the rows that have no such bounds.
    normalized = F.transform(
        "vals", lambda v, i: F.try_divide(v - F.get("lo", i), F.get("hi", i) - F.get("lo", i)))
    return rows.select("path", "line_no", "line_id", normalized.alias("normalized"))


def labelled_rows(lines: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Normalised rows split into features (all but the last value) and the
    label (the last value): path, line_no, line_id, features, label."""
    n = normalize_rows(lines, header)
    return n.select("path", "line_no", "line_id",
                    F.slice("normalized", 1, F.size("normalized") - 1).alias("features"),
                    F.element_at("normalized", -1).alias("label"))


def catalog(lines: DataFrame) -> DataFrame:
    """One row per file: path, relation, n_attributes, n_inputs, n_outputs,
    n_data_lines, n_valid_rows, n_malformed. Row validity only needs the
    attribute count, so it does not depend on the header being usable."""
    header = header_summary(lines)
    valid = (data_lines(lines, header).groupBy("path")
             .agg(F.count_if("row_ok").alias("n_valid_rows")))
    out = (header.join(valid, "path", "left")
           .withColumn("n_valid_rows", F.coalesce("n_valid_rows", F.lit(0)).cast("long")))
    return out.select("path", "relation", "n_attributes", "n_inputs", "n_outputs",
                      "n_data_lines", "n_valid_rows",
                      (F.col("n_data_lines") - F.col("n_valid_rows")).alias("n_malformed"))


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: path, n_attributes, ok, problem."""
    return header_summary(lines).select(
        "path", F.col("n_attributes").cast("int").alias("n_attributes"), "ok", "problem")


def attribute_profile(lines: DataFrame) -> DataFrame:
    """Declared domain and found values of every attribute: path, position, name, lo, hi,
    n_rows, n_outside, min_value, max_value, mean_value.

    Values are compared in long form, one row per value, so files may be of any width.
    Outside are values beyond the bounds and, where a set is declared, those not in it."""
    declared = attribute_table(lines)
    rows = data_lines(lines, header_summary(lines)).where("row_ok")
    values = rows.select("path", F.posexplode("vals").alias("i", "v")).select(
        "path", (F.col("i") + 1).cast("int").alias("position"), "v")
    bounds = declared.select("path", "position", "lo", "hi", F.when(F.col("kind") == "set", F.col("domain")).alias("listed"))
    outside = ((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))
               | F.coalesce(~F.array_contains("listed", F.col("v")), F.lit(False)))
    found = values.join(bounds, ["path", "position"]).groupBy("path", "position").agg(
        F.count("*").alias("n_rows"), F.count_if(outside).alias("n_outside"), F.min("v").alias("min_value"),
        F.max("v").alias("max_value"), F.avg("v").alias("mean_value"))
    return declared.join(found, ["path", "position"], "left").select(
        "path", "position", "name", "lo", "hi", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.when(F.col("lo").isNotNull(), F.coalesce("n_outside", F.lit(0))).alias("n_outside"),
        "min_value", "max_value", "mean_value")
