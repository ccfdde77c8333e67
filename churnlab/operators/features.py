"""Feature derivation, one-hot encoding, scaling and noise columns.

Stateless features are column expressions.  Features that depend on group or
column statistics are ``pyspark.ml`` estimators: ``fit`` runs one aggregate and
keeps a few numbers per group, ``transform`` applies them as literal lookups,
so the fitted steps travel inside a saved pipeline and score new rows alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import preset
from churnlab.functions.columns import number_text, right_closed_bins, row_hash, safe_divide
from churnlab.operators import robust
from churnlab.operators.stages import StateEstimator, StateModel, StateTransformer, lookup

# --- stateless features ---------------------------------------------------

# name -> (inputs, builder); ratios are NULL when the divisor is 0
RATIO_FEATURES = {
    "PercentOfYearsInCurrentRole": (["YearsInCurrentRole", "YearsAtCompany"],
                                    lambda: safe_divide("YearsInCurrentRole", "YearsAtCompany")),
    "YearsSincePromoOverTotalYearsRatio": (["YearsSinceLastPromotion", "YearsAtCompany"],
                                           lambda: safe_divide("YearsSinceLastPromotion", "YearsAtCompany")),
    "SalaryHikeToIncome": (["PercentSalaryHike", "MonthlyIncome"],
                           lambda: safe_divide("PercentSalaryHike", "MonthlyIncome")),
}


def compare_to(value: str, reference) -> F.Column:
    """'greater', 'equal' or 'less' (missing values compare as 'less')."""
    v = F.col(value).cast("double")
    return (F.when(v > reference, F.lit("greater"))
            .when(v == reference, F.lit("equal"))
            .otherwise(F.lit("less")))


def cross(a: str, b: str, numeric_b: bool = False, numeric_a: bool = False) -> F.Column:
    """a, '_', b as text; whole numbers without '.0'; NULL when either side is NULL."""
    left = number_text(a) if numeric_a else F.col(a).cast("string")
    right = number_text(b) if numeric_b else F.col(b).cast("string")
    return F.concat(left, F.lit("_"), right)


NOISE_LEVEL = "EmployeeEngagementLevel" + preset.NOISE_SUFFIX


def is_noise(column: str) -> bool:
    """True for a noise column and for the indicators of the noise level."""
    return column.endswith(preset.NOISE_SUFFIX) or column.startswith(NOISE_LEVEL)


def add_noise_columns(df: DataFrame, seed: int = preset.SEED,
                      identity: Sequence[str] = (preset.KEY, preset.EXTRACTED_AT)) -> DataFrame:
    """Four seeded noise columns (suffix ``_dummy``) used to check that models ignore noise.

    Two uniform integers 1..5, a High/Medium/Low level at 0.4/0.4/0.2 and a
    boolean that is true for 40% of rows.  Each value is a hash of the row's
    identity and the column tag, so it does not depend on partitioning.
    """
    ident = [c for c in identity if c in df.columns]

    def u(tag: str) -> F.Column:
        # uniform in [0, 1) from 53 bits of the hash
        h = row_hash(seed, F.lit(tag), *ident)
        return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))

    level = u("engagement")
    return df.withColumns({
        "WorkLifeBalanceScore_dummy": (F.floor(u("worklife") * 5) + 1).cast("int"),
        "WorkPlaceSatisfactionScore_dummy": (F.floor(u("workplace") * 5) + 1).cast("int"),
        NOISE_LEVEL: F.when(level < 0.4, "High").when(level < 0.8, "Medium").otherwise("Low"),
        "TrainingOpportunitiesBool_dummy": u("training") < F.lit(0.4),
    })


# --- group statistics -----------------------------------------------------

def group_modes_dict(df: DataFrame, group: str, value: str) -> dict:
    """{group: most frequent value}, smallest value on ties; one entry per group."""
    return {r[group]: r["mode"] for r in robust.group_modes(df, group, value).collect()
            if r[group] is not None}


def group_share_dict(df: DataFrame, group: str, flag: F.Column) -> dict:
    """{group: share of the group's rows where flag holds}."""
    rows = (df.groupBy(group).agg(F.avg(F.when(flag, 1.0).otherwise(0.0)).alias("s")).collect())
    return {r[group]: r["s"] for r in rows if r[group] is not None}


def group_mean_dict(df: DataFrame, group: str, value: str) -> dict:
    rows = df.groupBy(group).agg(F.avg(F.col(value).cast("double")).alias("m")).collect()
    return {r[group]: r["m"] for r in rows if r[group] is not None}


def ratio_to_group_mean(df: DataFrame, value: str, group: str, out: str) -> DataFrame:
    """value / mean of the value within the row's group; NULL on a NULL group or a zero mean."""
    means = group_mean_dict(df, group, value)
    return df.withColumn(out, safe_divide(F.col(value), lookup(group, means)))


def quantile_edges(df: DataFrame, column: str, probs=(0.25, 0.5, 0.75), exact: bool = True,
                   accuracy: int = 10000) -> list:
    q = (robust.exact_quantiles(df, [column], probs) if exact
         else robust.approx_quantiles(df, [column], probs, accuracy)).collect()
    if not q:
        return [None] * len(probs)
    return [q[0][f"q{i}"] for i in range(len(probs))]


def quantile_bins(df: DataFrame, column: str, out: str, labels=tuple(preset.DISTANCE_LABELS),
                  exact: bool = True, accuracy: int = 10000) -> tuple[DataFrame, list]:
    """Right-closed bins (0, p25], (p25, p50], (p50, p75], above p75; zero and below unbinned."""
    edges = quantile_edges(df, column, exact=exact, accuracy=accuracy)
    if any(e is None for e in edges):
        return df.withColumn(out, F.lit(None).cast("string")), edges
    return df.withColumn(out, right_closed_bins(column, [0.0] + edges, list(labels))), edges


# --- the attrition feature set --------------------------------------------

def group_statistics(df: DataFrame, added: Sequence[str], overtime_yes: str = "Yes",
                     with_distance: bool = True) -> dict:
    """All group statistics of the feature set from one grouped count.

    The (statistic, group, value) records of every statistic are unioned and
    counted together with partial aggregation, then folded per (statistic,
    group): the mode of JobSatisfaction per JobRole and per Department, the
    share of OverTime == 'Yes' per Department, and the exact DistanceFromHome
    quartiles.  The result is one row per group, collected once.
    """
    parts = []
    sat = F.col("JobSatisfaction").cast("double")

    def records(kind, group, value, flag=None):
        return df.select(F.lit(kind).alias("kind"), group.cast("string").alias("grp"), value.alias("v"),
                         (flag if flag is not None else F.lit(None)).cast("int").alias("flag"))

    if "SatisfactionToJobRoleAvg" in added:
        parts.append(records("role_mode", F.col("JobRole"), sat).where(F.col("grp").isNotNull()))
    if "SatisfactionToDepartmentAvg" in added:
        parts.append(records("dept_mode", F.col("Department"), sat).where(F.col("grp").isNotNull()))
    if "DeptOvertimeRatio" in added:
        flag = F.when(F.col("OverTime") == overtime_yes, 1).otherwise(0)
        parts.append(records("dept_overtime", F.col("Department"), F.lit(None).cast("double"), flag)
                     .where(F.col("grp").isNotNull()))
    if with_distance and "DistanceGroup" in added:
        parts.append(records("distance_edges", F.lit(""), F.col("DistanceFromHome").cast("double")))
    if not parts:
        return {}
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    counts = long.groupBy("kind", "grp", "v", "flag").agg(F.count(F.lit(1)).alias("n"))
    valued = F.col("v").isNotNull()
    mode = F.min_by(F.col("v"), F.when(valued, F.struct((-F.col("n")).alias("neg"), F.col("v"))))
    share = F.sum(F.col("flag") * F.col("n")) / F.sum("n")
    edges = F.percentile(F.when(F.col("kind") == "distance_edges", F.col("v")), [0.25, 0.5, 0.75], F.col("n"))
    rows = counts.groupBy("kind", "grp").agg(mode.alias("mode"), share.alias("share"), edges.alias("edges")).collect()
    out: dict = {}
    for r in rows:
        if r["kind"] == "distance_edges":
            out["distance_edges"] = list(r["edges"]) if r["edges"] is not None else [None, None, None]
        elif r["kind"] == "dept_overtime":
            out.setdefault("dept_overtime", {})[r["grp"]] = r["share"]
        else:
            out.setdefault(r["kind"], {})[r["grp"]] = r["mode"]
    for k in ("role_mode", "dept_mode", "dept_overtime"):
        out.setdefault(k, {})
    if with_distance and "DistanceGroup" in added:
        out.setdefault("distance_edges", [None, None, None])
    return out


FEATURE_INPUTS = {
    "PercentOfYearsInCurrentRole": ["YearsInCurrentRole", "YearsAtCompany"],
    "YearsSincePromoOverTotalYearsRatio": ["YearsSinceLastPromotion", "YearsAtCompany"],
    "SalaryHikeToIncome": ["PercentSalaryHike", "MonthlyIncome"],
    "SatisfactionToJobRoleAvg": ["JobSatisfaction", "JobRole"],
    "SatisfactionToDepartmentAvg": ["JobSatisfaction", "Department"],
    "DeptOvertimeRatio": ["Department", "OverTime"],
    "DistanceGroup": ["DistanceFromHome"],
    "AgeGroup": ["Age"],
    "MaritalGenderInteraction": ["MaritalStatus", "Gender"],
    "OvertimeJobSatisfactionInteraction": ["OverTime", "JobSatisfaction"],
    "PerformanceJobSatisfactionInteraction": ["PerformanceRating", "JobSatisfaction"],
    "YearsAtCompanyPerformanceInteraction": ["YearsAtCompany", "PerformanceRating"],
}

CATEGORICAL_FEATURES = ["SatisfactionToJobRoleAvg", "SatisfactionToDepartmentAvg", "DistanceGroup",
                        "AgeGroup", "MaritalGenderInteraction", "OvertimeJobSatisfactionInteraction",
                        "PerformanceJobSatisfactionInteraction"]


class AttritionFeatures(StateEstimator):
    """Derives the attrition feature set; a feature whose inputs are missing is skipped.

    Fitted state: JobSatisfaction mode per JobRole and per Department, the
    overtime share per Department and the DistanceFromHome quartiles.
    """

    def __init__(self, exact_quantiles: bool = True, positive_overtime: str = "Yes"):
        super().__init__({"exact": exact_quantiles, "overtime_yes": positive_overtime})

    def plan(self, columns: Sequence[str]) -> tuple[list, list]:
        have = set(columns)
        added = [f for f, need in FEATURE_INPUTS.items() if all(c in have for c in need)]
        skipped = [f for f in FEATURE_INPUTS if f not in added]
        return added, skipped

    def _fit(self, df: DataFrame) -> "AttritionFeaturesModel":
        cfg = self.get_state()
        added, skipped = self.plan(df.columns)
        st = dict(cfg, added=added, skipped=skipped)
        if not cfg["exact"] and "DistanceGroup" in added:
            st["distance_edges"] = quantile_edges(df, "DistanceFromHome", exact=False)
        stats = group_statistics(df, added, cfg["overtime_yes"], with_distance=cfg["exact"])
        st.update(stats)
        return AttritionFeaturesModel(st)


class AttritionFeaturesModel(StateModel):
    def added(self) -> list:
        return list(self.get_state().get("added", []))

    def skipped(self) -> list:
        return list(self.get_state().get("skipped", []))

    def expressions(self) -> dict:
        st = self.get_state()
        exprs = {}
        for name in st.get("added", []):
            if name in RATIO_FEATURES:
                exprs[name] = RATIO_FEATURES[name][1]()
            elif name == "SatisfactionToJobRoleAvg":
                exprs[name] = compare_to("JobSatisfaction", lookup("JobRole", st["role_mode"]).cast("double"))
            elif name == "SatisfactionToDepartmentAvg":
                exprs[name] = compare_to("JobSatisfaction", lookup("Department", st["dept_mode"]).cast("double"))
            elif name == "DeptOvertimeRatio":
                exprs[name] = lookup("Department", st["dept_overtime"]).cast("double")
            elif name == "DistanceGroup":
                edges = st["distance_edges"]
                exprs[name] = (F.lit(None).cast("string") if any(e is None for e in edges)
                               else right_closed_bins("DistanceFromHome", [0.0] + edges,
                                                      preset.DISTANCE_LABELS))
            elif name == "AgeGroup":
                exprs[name] = right_closed_bins("Age", preset.AGE_EDGES, preset.AGE_LABELS)
            elif name == "MaritalGenderInteraction":
                exprs[name] = cross("MaritalStatus", "Gender")
            elif name == "OvertimeJobSatisfactionInteraction":
                exprs[name] = cross("OverTime", "JobSatisfaction", numeric_b=True)
            elif name == "PerformanceJobSatisfactionInteraction":
                exprs[name] = cross("PerformanceRating", "JobSatisfaction", numeric_a=True, numeric_b=True)
            elif name == "YearsAtCompanyPerformanceInteraction":
                exprs[name] = F.col("YearsAtCompany").cast("double") * F.col("PerformanceRating").cast("double")
        return exprs

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


# --- one-hot encoding -----------------------------------------------------

MAX_LEVELS = 1_000

def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, level, indicator, rows: every distinct non-null level, compared exactly."""
    counts = robust.text_value_counts(df, cols, "level")
    return counts.select(robust.NAME, "level",
                         F.concat(F.col(robust.NAME), F.lit("_"), F.col("level")).alias("indicator"),
                         F.col("rows").cast("bigint"))


class OneHot(StateEstimator):
    """One 0/1 indicator column per level, none dropped; NULL or unseen levels give all zeros.

    The vocabulary is learned with one grouped count over all columns at once and
    saved sorted, so unseen rows encode the same way.  Indicator columns are named
    ``column_level``; Spark resolves names without regard to case, so a level that
    differs from another only by case (``Male`` and ``male``) gets a numbered suffix.
    More than ``MAX_LEVELS`` levels a column on average are refused: such columns are not categories.
    """

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__({"columns": list(columns)})

    def _fit(self, df: DataFrame) -> "OneHotModel":
        cols = [c for c in self.get_state()["columns"] if c in df.columns]
        vocab: dict = {c: [] for c in cols}
        if cols:
            most = MAX_LEVELS * len(cols)
            levels = vocabulary(df, cols).select(robust.NAME, "level").limit(most + 1).collect()
            if len(levels) > most:
                raise ValueError(f"more than {most} levels to encode in {', '.join(cols)}")
            for r in levels:
                vocab[r[0]].append(r[1])
        taken = {c.lower() for c in df.columns if c not in cols}
        names: dict = {}
        for c in cols:
            names[c] = []
            for lv in sorted(vocab[c]):
                name, i = indicator_name(c, lv), 2
                while name.lower() in taken:
                    name, i = f"{indicator_name(c, lv)}__{i}", i + 1
                taken.add(name.lower())
                names[c].append([lv, name])
        return OneHotModel({"columns": cols, "indicators": names})


class OneHotModel(StateModel):
    def indicators(self) -> list:
        st = self.get_state()
        return [name for c in st["columns"] for _, name in st["indicators"][c]]

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_state()
        out = []
        for f in df.columns:
            if f in st["indicators"]:
                src = F.col(f).cast("string")
                out += [F.coalesce(src == F.lit(lv), F.lit(False)).cast("int").alias(name)
                        for lv, name in st["indicators"][f]]
            else:
                out.append(F.col(f))
        return df.select(*out)


# --- standard scaling -----------------------------------------------------

def fit_scaling(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """column_name, mean, scale: mean and population std (1 for a constant column), one pass."""
    cols = list(cols)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias(robust.NAME), F.col(f"m_{c}").alias("mean"),
                        F.when(F.col(f"s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{c}")).alias("scale"))
               for c in cols]
    return wide.select(F.inline(F.array(*entries)))


class StandardScale(StateEstimator):
    """Centre by the mean and divide by the population standard deviation."""

    def __init__(self, columns: Sequence[str] = ()):
        super().__init__({"columns": list(columns)})

    def _fit(self, df: DataFrame) -> "StandardScaleModel":
        cols = [c for c in self.get_state()["columns"] if c in df.columns]
        stats = {r[robust.NAME]: [r["mean"], r["scale"]] for r in fit_scaling(df, cols).collect()} if cols else {}
        return StandardScaleModel({"columns": cols, "stats": stats})


class StandardScaleModel(StateModel):
    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.get_state()["stats"]
        return df.withColumns({c: (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
                               for c, (m, s) in st.items() if m is not None})

    def inverse(self, df: DataFrame) -> DataFrame:
        st = self.get_state()["stats"]
        return df.withColumns({c: F.col(c) * F.lit(s) + F.lit(m) for c, (m, s) in st.items() if m is not None})


class NoiseColumns(StateTransformer):
    """Adds the seeded ``_dummy`` noise columns (see ``add_noise_columns``)."""

    def __init__(self, seed: int = preset.SEED):
        super().__init__({"seed": seed})

    def _transform(self, df: DataFrame) -> DataFrame:
        return add_noise_columns(df, self.get_state()["seed"])
