"""Normalize section names and titles, and extract speaker names from them."""

import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    btrim,
    coalesce,
    contains,
    get,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
)

from talkshelf.functions.expressions import ColumnOrName, as_column, array_literal

# Sentinel lookup values: the speaker is unknown, or must be extracted from the title.
UNKNOWN = "unknown"
EVALUATE = "evaluate"

# Spark traverses expressions recursively, so longer rule lists are applied in batches of this size.
_MAX_NESTED_RULES = 64


class LabelRule(NamedTuple):
    """A denylisted section name, or a regex pattern and its replacement."""

    priority: int
    kind: str
    pattern: str
    replacement: str


class SpeakerAlias(NamedTuple):
    """A mapping from an alias to a canonical speaker name."""

    alias: str
    canonical: str


def normalize_title(title: ColumnOrName) -> Column:
    """Lowercase a link title and strip leading and trailing spaces and quotes."""
    return lower(btrim(title, lit(" '\"")))


def is_denied(section: ColumnOrName, rules: Iterable[LabelRule]) -> Column:
    """Check whether the section is on the denylist; null for a null section."""
    denylist = [rule.pattern for rule in rules if rule.kind == "deny"]
    return array_contains(array_literal(denylist, "string"), as_column(section))


def is_speaker(preacher: ColumnOrName) -> Column:
    """Check whether a ``preacher`` value is a name rather than a sentinel value."""
    return ~as_column(preacher).isin(UNKNOWN, EVALUATE)


def apply_rewrite_rules(
    label: ColumnOrName, rules: Iterable[LabelRule], kind: str
) -> Column:
    """Apply the rules of the given kind in order, each to the output of the previous one.

    Character classes and word boundaries are Unicode-aware. A replacement references capture
    groups as ``$1`` or ``${1}``; everything else in it is literal.
    """
    java_rules = [_to_java_regex_rule(rule) for rule in rules if rule.kind == kind]

    def apply_batch(value: Column, start: int) -> Column:
        for java_rule in java_rules[start : start + _MAX_NESTED_RULES]:
            value = regexp_replace(value, java_rule.pattern, java_rule.replacement)
        return value

    if len(java_rules) <= _MAX_NESTED_RULES:
        return apply_batch(as_column(label), 0)
    batch_starts = range(0, len(java_rules), _MAX_NESTED_RULES)
    return aggregate(
        array_literal(batch_starts, "int"),
        as_column(label),
        lambda acc, start: coalesce(
            *(when(start == n, apply_batch(acc, n)) for n in batch_starts)
        ),
    )


def trace_rewrite_rules(
    label: ColumnOrName, rules: Iterable[LabelRule], kind: str
) -> Column:
    """Return the ``priority`` and input ``value`` of each rule that changes the label.

    Every pattern is recompiled for each row, so deduplicate the labels first.
    """
    java_rules = array_literal(
        (_to_java_regex_rule(rule)._asdict() for rule in rules if rule.kind == kind),
        "struct<priority: bigint, pattern: string, replacement: string>",
    )

    def apply_rule(state: Column, rule: Column) -> Column:
        rewritten = regexp_replace(state["value"], rule["pattern"], rule["replacement"])
        change = struct(
            rule["priority"].alias("priority"), state["value"].alias("value")
        )
        changes = array_append(state["changes"], change).alias("changes")
        new_state = struct(rewritten.alias("value"), changes)
        return when(rewritten != state["value"], new_state).otherwise(state)

    no_changes = array_literal([], "struct<priority: bigint, value: string>").alias(
        "changes"
    )
    return aggregate(
        java_rules, struct(as_column(label).alias("value"), no_changes), apply_rule
    )["changes"]


def rewrite_labels(rules: Sequence[LabelRule]) -> dict[str, Column]:
    """Return the rewritten ``section`` and ``title`` columns for ``DataFrame.withColumns``."""
    return {
        kind: apply_rewrite_rules(kind, rules, kind) for kind in ("section", "title")
    }


def find_speakers(text: ColumnOrName, aliases: Iterable[SpeakerAlias]) -> Column:
    """Return the distinct speakers with an alias anywhere in the text, in ``aliases`` order."""
    alias_lookup = array_literal(
        (alias._asdict() for alias in aliases),
        "struct<alias: string, canonical: string>",
    )
    matches = F.filter(alias_lookup, lambda entry: contains(text, entry["alias"]))
    return array_distinct(matches["canonical"])


def resolve_alias(text: ColumnOrName, aliases: Iterable[SpeakerAlias]) -> Column:
    """Return the canonical speaker for the first of ``aliases`` found in the text, or null."""
    return get(find_speakers(text, aliases), 0)


def nearest_label(label: ColumnOrName, candidates: Iterable[str]) -> Column:
    """Return ``(edits, label)`` for the closest candidate by edit distance; ties sort by label."""
    distances = transform(
        array_literal(candidates, "string"),
        lambda candidate: struct(
            levenshtein(label, candidate).alias("edits"), candidate.alias("label")
        ),
    )
    return array_min(distances)


def _to_java_regex_rule(rule: LabelRule) -> LabelRule:
    replacement = re.sub(r"\$\{([0-9]+)\}", r"$\1", rule.replacement)
    replacement = re.sub(r"\\|\$(?![0-9])", r"\\\g<0>", replacement)
    return rule._replace(pattern="(?U)" + rule.pattern, replacement=replacement)
