"""Detection rules as metadata plus a boolean column.

A rule fires when its condition is true; a NULL condition (missing input)
does not fire.  Rules are evaluated in list order inside one projection, so
applying all of them adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.columns import chosen


@dataclass(frozen=True)
class Rule:
    rule_id: str
    name: str
    severity: str
    mitre: str
    condition: Callable[[], Column]
    inputs: tuple[str, ...]


def _has_tag(tag: str) -> Column:
    return F.array_contains(F.col("tags"), tag)


# The built-in rule set: id, name, severity, MITRE ATT&CK technique and condition.
BRUTE_FORCE = Rule(
    "SIGMA-001", "Brute Force SSH", "HIGH", "T1110",
    lambda: _has_tag("brute_force") & (F.col("attempts_5min") >= 5), ("tags", "attempts_5min"),
)
PRIVILEGE_ESCALATION = Rule(
    "SIGMA-002", "Privilege Escalation", "CRITICAL", "T1548",
    lambda: _has_tag("privilege_esc"), ("tags",),
)
OFF_HOURS_LOGIN = Rule(
    "SIGMA-003", "Off-Hours Login", "MEDIUM", "T1078",
    lambda: (F.col("is_night") == 1) & _has_tag("login_success"), ("tags", "is_night"),
)
PASSWORD_SPRAYING = Rule(
    "SIGMA-004", "Multiple Users Same IP", "HIGH", "T1110.003",
    lambda: F.col("distinct_users_5min") >= 3, ("distinct_users_5min",),
)
CRITICAL_SEVERITY = Rule(
    "SIGMA-005", "Critical Severity Event", "CRITICAL", "T1499",
    lambda: F.col("severity") <= 2, ("severity",),
)
DEFAULT_RULES = [BRUTE_FORCE, PRIVILEGE_ESCALATION, OFF_HOURS_LOGIN, PASSWORD_SPRAYING, CRITICAL_SEVERITY]

HIT_TYPE = T.StructType(
    [
        T.StructField("rule_id", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("mitre", T.StringType()),
    ]
)
_INPUT_TYPES = {"tags": T.ArrayType(T.StringType())}


def with_rule_inputs(events: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add every input a rule reads but the table lacks, as NULL (so the rule cannot fire)."""
    needed = {c for r in rules for c in r.inputs if c not in events.columns}
    if not needed:
        return events
    return events.withColumns({c: F.lit(None).cast(_INPUT_TYPES.get(c, T.LongType())) for c in sorted(needed)})


def rule_fires(rule: Rule) -> Column:
    """True when the rule fires; NULL conditions count as false."""
    return F.coalesce(rule.condition(), F.lit(False))


def hits_column(rules: list[Rule] | None = None) -> Column:
    """Array of hit structs, in rule order; empty when nothing fires."""
    rules = rules or DEFAULT_RULES
    hits = [
        (
            rule_fires(r),
            F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.name).alias("rule_name"),
                F.lit(r.severity).alias("severity"),
                F.lit(r.mitre).alias("mitre"),
            ),
        )
        for r in rules
    ]
    return chosen(hits, HIT_TYPE)


def apply_rules(events: DataFrame, rules: list[Rule] | None = None, out: str = "sigma_alerts") -> DataFrame:
    """Add the list of rule hits of every event."""
    rules = rules or DEFAULT_RULES
    return with_rule_inputs(events, rules).withColumn(out, hits_column(rules))


def detect(events: DataFrame, rule: Rule) -> DataFrame:
    """Events on which one rule fires."""
    return with_rule_inputs(events, [rule]).filter(rule_fires(rule))


def detect_brute_force(events: DataFrame) -> DataFrame:
    """Brute-force tag with at least five events of the address in the window (T1110)."""
    return detect(events, BRUTE_FORCE)


def detect_privilege_escalation(events: DataFrame) -> DataFrame:
    """Privilege-escalation tag (T1548)."""
    return detect(events, PRIVILEGE_ESCALATION)


def detect_off_hours_login(events: DataFrame) -> DataFrame:
    """Successful login at night (T1078)."""
    return detect(events, OFF_HOURS_LOGIN)


def detect_password_spraying(events: DataFrame) -> DataFrame:
    """Three or more distinct users of one address in the window (T1110.003)."""
    return detect(events, PASSWORD_SPRAYING)


def detect_critical_severity(events: DataFrame) -> DataFrame:
    """Severity 0 to 2 (T1499)."""
    return detect(events, CRITICAL_SEVERITY)
