"""Translate DML and variable statements to Spark SQL.

Data files are immutable, so DELETE, UPDATE and MERGE become one query for the table's new rows.
"""

import re
from collections.abc import Mapping

from quaywork.plans.dialect.masks import FLAGS, MASK, OPERAND, Masks
from quaywork.plans.dialect.operators import ASSIGNS
from quaywork.schemas import translate_type_names

_TARGET = rf"(?P<table>{OPERAND})(?:\s+(?:AS\s+)?(?P<alias>\w+))??"
_CONDITION = r"\s+WHERE\b(?P<where>.*)"
_DELETE = re.compile(rf"\s*DELETE\s+(?:FROM\s+)?{_TARGET}{_CONDITION}", FLAGS)
_TRUNCATE = re.compile(rf"\s*TRUNCATE\s+TABLE\s+({OPERAND})\s*", FLAGS)
_SET = r"\s+SET\b(?P<set>(?:(?!\bFROM\b).)*?)"
_UPDATE = re.compile(rf"\s*UPDATE\s+{_TARGET}{_SET}{_CONDITION}", FLAGS)

_WHEN = r"\bWHEN\s+(?=(?:NOT\s+)?MATCHED\b)"
_MERGE = re.compile(
    rf"""\s*MERGE\s+(?:INTO\s+)?{_TARGET} \s+USING\s* (?P<source>{OPERAND})
        (?:\s+(?:AS\s+)?(?P<source_alias>\w+))?? \s+ON\b (?P<on>.*?) {_WHEN} (?P<clauses>.*)""",
    FLAGS | re.VERBOSE,
)
_MERGE_CLAUSE = re.compile(
    rf"""(?P<unmatched>NOT\s+)? MATCHED (?:\s+BY\s+(?:TARGET|(?P<by_source>SOURCE)))?
        (?:\s+AND\b(?P<condition>.*))? \s+THEN\s+ (?: (?P<delete>DELETE) | UPDATE\s+SET\b(?P<set>.*)
        | INSERT\s* (?P<columns>{MASK})? \s* (?: ROW | VALUES\s*(?P<values>{MASK}) ) ) \s*""",
    FLAGS | re.VERBOSE,
)

_DECLARE = re.compile(
    r"\s*DECLARE\s+(\w+(?:\s*,\s*\w+)*)(.*?)(?:\bDEFAULT\b(.*))?", FLAGS
)


def translate_dml(statement: str, masks: Masks) -> str:
    """Translate a masked statement if it is single-table DML or declares or sets a variable."""
    if match := _DELETE.fullmatch(statement):
        retained_query = f"SELECT * FROM {_format_aliased_target(match, masks)} WHERE ({match['where']}) IS NOT TRUE"
        return _build_insert_overwrite(match["table"], retained_query)
    if match := _TRUNCATE.fullmatch(statement):
        return _build_insert_overwrite(match[1], f"SELECT * FROM {match[1]} LIMIT 0")
    if match := _UPDATE.fullmatch(statement):
        assignments = _parse_assignments(match["set"]).items()
        updates = {
            name: f"IF({match['where']}, {value}, {name})"
            for name, value in assignments
        }
        return _build_insert_overwrite(
            match["table"],
            build_select_replace("*", updates, _format_aliased_target(match, masks)),
        )
    if match := _MERGE.fullmatch(statement):
        return _translate_merge(match, masks)
    if declare_match := _DECLARE.fullmatch(statement):
        return _translate_declare(*declare_match.groups(""), masks)
    statement = re.sub(r"\A\s*SET\b", "SET VARIABLE", statement, flags=FLAGS).replace(
        ASSIGNS, "="
    )
    return re.sub(r"\A\s*INSERT\s++(?!INTO\b)", "INSERT INTO ", statement, flags=FLAGS)


def build_select_replace(
    columns: str, replacements: Mapping[str, str], source: str
) -> str:
    """Build a query that selects `columns` and applies `replacements`, preserving column order."""
    if not replacements:
        return f"SELECT {columns} FROM {source}"
    temp_aliases = {name: f"_new_{i}" for i, name in enumerate(replacements)}
    projections = ", ".join(
        f"{replacements[name]} AS {temp_aliases[name]}" for name in replacements
    )
    assignments = ", ".join(f"{name} = {temp_aliases[name]}" for name in replacements)
    pipe_operators = f"|> SET {assignments} |> DROP {', '.join(temp_aliases.values())}"
    return f"SELECT * FROM (SELECT {columns}, {projections} FROM {source} {pipe_operators})"


def _translate_merge(match: re.Match, masks: Masks) -> str:
    table = match["table"]
    join_condition = match["on"]
    target = _format_aliased_target(match, masks)
    target_alias = _resolve_alias(table, match["alias"], masks)
    source_alias = _resolve_alias(match["source"], match["source_alias"], masks)
    source = f"{match['source']} AS {source_alias}"
    clauses = list(
        map(_MERGE_CLAUSE.fullmatch, re.split(_WHEN, match["clauses"], flags=FLAGS))
    )
    if None in clauses:
        raise ValueError(
            f"unsupported clause in MERGE: WHEN {masks.show(match['clauses'])}"
        )
    update_delete_clauses = [
        clause for clause in clauses if clause["delete"] or clause["set"]
    ]

    insert_queries, exclusions = [], []
    for clause in (clause for clause in clauses if clause not in update_delete_clauses):
        condition = f"({clause['condition'] or 'TRUE'})"
        anti_join = f"{source} ANTI JOIN {target} ON {join_condition}"
        where = " AND ".join([*exclusions, condition])
        values = (
            masks.flat(clause["values"])[1:-1]
            if clause["values"]
            else f"{source_alias}.*"
        )
        if clause["columns"]:
            columns = masks.flat(clause["columns"])[1:-1].split(",")
            null_padding_join = (
                f"LEFT JOIN (SELECT * FROM {table} LIMIT 0) AS _blank ON FALSE"
            )
            projections = ", ".join(
                f"{value} AS _value_{i}" for i, value in enumerate(values.split(","))
            )
            replacements = {name: f"_value_{i}" for i, name in enumerate(columns)}
            relation = f"(SELECT {projections} FROM {anti_join} WHERE {where}) {null_padding_join}"
            insert_queries.append(
                build_select_replace("_blank.*", replacements, relation)
            )
        else:
            insert_queries.append(f"SELECT {values} FROM {anti_join} WHERE {where}")
        exclusions.append(f"{condition} IS NOT TRUE")
    if not update_delete_clauses:
        return f"INSERT INTO {table} {' UNION ALL '.join(insert_queries)}"

    def build_case_expression(results: list[str], default: str) -> str:
        cases = (
            f"WHEN _given IS {'' if clause['by_source'] else 'NOT'} NULL "
            f"AND ({clause['condition'] or 'TRUE'}) THEN {result}"
            for clause, result in zip(update_delete_clauses, results)
        )
        return f"CASE {' '.join(cases)} ELSE {default} END"

    updates = [
        _parse_assignments(clause["set"]) if clause["set"] else {}
        for clause in update_delete_clauses
    ]
    values = {
        name: build_case_expression(
            [update.get(name, old_value) for update in updates], old_value
        )
        for name, old_value in {
            name: f"{target_alias}.{name}" for update in updates for name in update
        }.items()
    }
    retain_condition = build_case_expression(
        [str(not clause["delete"]) for clause in update_delete_clauses], "TRUE"
    )
    flagged_source = f"(SELECT *, TRUE AS _given FROM {source}) AS {source_alias}"
    retained_query = build_select_replace(
        f"{target_alias}.*",
        values,
        f"{target} LEFT JOIN {flagged_source} ON {join_condition} WHERE {retain_condition}",
    )
    count_template = (
        f"(SELECT count(*) FROM {target} {{}} JOIN {source} ON {join_condition})"
    )
    return (
        f"ASSERT {count_template.format('INNER')} = {count_template.format('SEMI')} "
        "AS 'MERGE must match at most one source row for each target row';"
        + _build_insert_overwrite(
            table, " UNION ALL ".join([retained_query, *insert_queries])
        )
    )


def _translate_declare(
    names: str, declared_type: str, default: str, masks: Masks
) -> str:
    """Translate DECLARE. A default can contain a subquery only if assigned in a separate SET."""
    if not declared_type.strip():
        template = f"DECLARE OR REPLACE VARIABLE {{0}} DEFAULT {default}"
    else:
        template = translate_type_names(
            f"DECLARE OR REPLACE VARIABLE `{{0}}` {masks.show(declared_type)}"
        )
        template += f";SET VARIABLE {{0}} = {default}" if default else ""
    return ";".join(template.format(name.strip()) for name in names.split(","))


def _build_insert_overwrite(table: str, query: str) -> str:
    return f"INSERT OVERWRITE {table} BY NAME {query}"


def _parse_assignments(set_clause: str) -> dict[str, str]:
    pairs = (item.split(ASSIGNS) for item in set_clause.split(","))
    return {name.strip().rpartition(".")[2].lower(): value for name, value in pairs}


def _resolve_alias(table: str, alias: str | None, masks: Masks) -> str:
    name = masks.show(table)
    return alias or (
        "_source" if name.startswith("(") else masks.hide(name.rpartition(".")[2])
    )


def _format_aliased_target(match: re.Match, masks: Masks) -> str:
    return (
        f"{match['table']} AS {_resolve_alias(match['table'], match['alias'], masks)}"
    )
