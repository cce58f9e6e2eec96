"""Rule application (compat and strict), loaders, routing and rule reports on small tables."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from cloakwork.functions import masks
from cloakwork.operators import routing, rules
from cloakwork.sources import config
from tests.helpers import plan_text

PERSON_SCHEMA = ("firstname string, lastname string, gender string, dept string, salary bigint, "
                 "Ipaddress string, Url string")
# The first row has what masks must get right: an accent, a quote, zeros in the address and a zero salary.
MEMBERS = [
    ("Zoë", "O'Neill", "F", "Sales", 0, "10.0.0.7", "https://portal.test/m?id=7"),
    ("", "van Dijk", "u", " IT", -5, "fe80::1", ""),
    (None, None, None, None, None, None, None),
    ("", "van Dijk", "u", " IT", -5, "fe80::1", ""),
]


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(MEMBERS, PERSON_SCHEMA)


def test_compat_adds_prefixed_columns_with_legacy_effects(people):
    rule_list = [("Ipaddress", rules.URL_TOKEN), ("lastname", rules.EMAIL_TOKEN), ("dept", "udf_dept_desc"),
                 ("salary", rules.NULLIFY_TOKEN), ("firstname", rules.SIN_TOKEN)]
    out = rules.apply_rules_compat(people, rule_list)
    assert out.columns == people.columns + ["Hashed_urlIpaddress", "Hashed_Emaillastname",
                                            "Hashed_urlsalary", "Hashed_Emailfirstname"]
    rows = out.collect()
    assert len(rows) == len(MEMBERS)
    first = rows[0]
    assert first.Hashed_urlIpaddress == "ihfhfhfo"
    assert first.Hashed_Emaillastname == repr(hashlib.md5(b"O'Neill" * 2).digest())
    assert first.Hashed_urlsalary is None and first.Hashed_Emailfirstname is None
    assert all(r.Hashed_urlIpaddress is None for r in rows if r.Ipaddress is None)


def test_compat_finds_columns_ignoring_case_and_replaces_same_names(people):
    out = rules.apply_rules_compat(people, [("ipaddress", rules.URL_TOKEN), ("IPADDRESS", rules.URL_TOKEN)])
    # The second rule's name equals the first's ignoring case: replaced in place, new spelling.
    assert out.columns == people.columns + ["Hashed_urlIPADDRESS"]


def test_compat_missing_column_fails_but_unknown_tokens_are_ignored(people):
    assert rules.apply_rules_compat(people, [("nope", "shift"), ("dept", "")]).columns == people.columns
    with pytest.raises(ValueError):
        rules.apply_rules_compat(people, [("nope", rules.URL_TOKEN)])


def test_chain_twice_changes_no_values(people):
    chain = [("Ipaddress", rules.URL_TOKEN), ("salary", rules.NULLIFY_TOKEN)]
    once = rules.apply_rules_compat(rules.apply_rules_compat(people, chain), [("ipaddress", rules.URL_TOKEN)])
    twice = rules.apply_rules_compat(rules.apply_rules_compat(once, chain), [("ipaddress", rules.URL_TOKEN)])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def _lines(*pairs):
    return [rules.RuleLine(f, t, i) for i, (f, t) in enumerate(pairs, start=1)]


def test_strict_masks_in_place_and_keeps_nullified_types(people):
    lines = _lines(("Ipaddress", "shift"), (" lastname ", "digest "), ("salary", "nullify"),
                   ("dept", "substitute"), ("firstname", "hmac"))
    out = rules.apply_rules_strict(people, lines, key="abc")
    assert out.columns == people.columns
    assert dict(out.dtypes)["salary"] == "bigint"
    first = out.first()
    assert first.Ipaddress == "ihfhfhfo" and first.lastname == hashlib.md5(b"O'Neill" * 2).hexdigest()
    assert first.dept == "selas" and first.salary is None and len(first.firstname) == 64
    assert out.count() == len(MEMBERS)


@pytest.mark.parametrize("pairs, status", [
    ((("dept", "frobnicate"),), "unknown_token"),
    ((("middle_name", "shift"),), "missing_field"),
    ((("lastname", "hmac"), ("LastName ", "digest")), "conflict"),
])
def test_strict_refuses_invalid_rule_sets_before_reading(people, pairs, status):
    with pytest.raises(rules.RuleSetError) as err:
        rules.apply_rules_strict(people, _lines(*pairs))
    assert {p.status for p in err.value.problems} == {status}


def test_strict_highest_line_wins_for_repeated_identical_tokens(people):
    out = rules.apply_rules_strict(people, _lines(("dept", "nullify"), ("DEPT", "nullify")))
    assert out.first().dept is None


def test_mask_columns_without_a_rule_table(people):
    out = rules.mask_columns(people, {"Ipaddress": "shift", "salary": "nullify", "firstname": "hmac",
                                      "dept": ("substitute", {"mapping": {"Sales": "S"}, "default": "-"})},
                             key="abc")
    assert out.columns == people.columns and dict(out.dtypes)["salary"] == "bigint"
    first = out.first()
    assert (first.Ipaddress, first.salary, first.dept) == ("ihfhfhfo", None, "S")
    assert first.firstname == hmac.new(b"abc", "Zoë".encode(), hashlib.sha256).hexdigest()
    with pytest.raises(ValueError):
        rules.mask_columns(people, {"nope": "shift"})


def test_merged_rule_sets_mask_each_column_once(people):
    first = _lines(("lastname", "digest"), ("dept", "shift"), ("dept", "nullify"), ("gender", "shift"))
    second = _lines((" LastName", "hmac"), ("gender", "frobnicate"))
    row = rules.apply_rules_strict(people, rules.merge_rule_lines([first, second]), key="abc").first()
    assert row.lastname == hmac.new(b"abc", b"O'Neill", hashlib.sha256).hexdigest()
    assert row.dept is None and row.gender == "J"


def test_strict_plan_is_one_projection(people):
    out = rules.apply_rules_strict(people, _lines(("Ipaddress", "shift"), ("firstname", "hmac")))
    plan = plan_text(out)
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


# --------------------------------------------------------------------------- loaders and routing

CATALOG = [("mbr_History", "client_a", "x", 1), ("clm_History", "client_b", None, 2),
           ("mbr_clm_link", "client_a", "", 3), ("MBR_upper", "client_c", "y", 4),
           ("provider", "client_c", None, 5), ("mbr_History", None, None, 6),
           (" clm_History ", "client_b", None, 7), ("007", "client_d", None, 8)]
FAMILIES = [("mbr", "mbr", "mbr_History", ["udf_Url_Deidentification"], 1),
            ("clm", "clm", "clm_History", None, 2),
            ("prv", "provider", None, None, 3)]
FIELD_RULES = [("mbr", "Ipaddress", rules.URL_TOKEN, 1), ("mbr", "lastname", rules.EMAIL_TOKEN, 2),
               ("mbr", "lastname", "hmac", 3), ("clm", "salary", rules.NULLIFY_TOKEN, 4),
               ("clm", "firstname", rules.SIN_TOKEN, 5), ("mbr", "dept", "udf_dept_desc", 6),
               ("prv", "url", "base64", 7)]


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(CATALOG, "tablename string, clientname string, region string, line_no int")


@pytest.fixture()
def families(spark):
    return spark.createDataFrame(
        FAMILIES, "family string, pattern string, exact_table string, allowed_tokens array<string>, run_order int")


@pytest.fixture()
def field_rules(spark):
    return spark.createDataFrame(FIELD_RULES, "family string, field_name string, rule_token string, line_no int")


def test_catalog_last_line_wins_even_when_null(catalog):
    got = {r.tablename: (r.clientname, r.first_line) for r in config.load_table_catalog(catalog).collect()}
    assert got["mbr_History"] == (None, 1)
    assert got[" clm_History "] == ("client_b", 7) and got["007"] == ("client_d", 8)
    assert len(got) == 7


def test_rule_sets_keep_last_token_and_first_line(field_rules):
    got = {(r.family, r.field_name): (r.rule_token, r.first_line)
           for r in config.load_rule_sets(field_rules).collect()}
    assert got[("mbr", "lastname")] == ("hmac", 2)


def test_substring_routing_is_case_sensitive(catalog, families):
    routed = routing.route_substring(config.load_table_catalog(catalog), families)
    got = sorted((r.tablename, r.family) for r in routed.collect())
    assert got == [(" clm_History ", "clm"), ("clm_History", "clm"), ("mbr_History", "mbr"),
                   ("mbr_clm_link", "clm"), ("mbr_clm_link", "mbr"), ("provider", "prv")]


def test_exact_routing_honours_allowed_tokens(catalog, families, field_rules):
    out = routing.route_exact(config.load_table_catalog(catalog), families, config.load_rule_sets(field_rules))
    got = sorted((r.tablename, r.field_name, r.rule_token) for r in out.collect())
    # lastname's winning token (hmac) is not allowed for mbr, so it gives no row.
    assert got == [("clm_History", "firstname", rules.SIN_TOKEN), ("clm_History", "salary", rules.NULLIFY_TOKEN),
                   ("mbr_History", "Ipaddress", rules.URL_TOKEN)]


def test_coverage_lists_unrouted_tables_with_empty_arrays(catalog, families, field_rules):
    out = routing.coverage(config.load_table_catalog(catalog), families, config.load_rule_sets(field_rules))
    got = {r.tablename: (r.families, r.crf_columns_list) for r in out.collect()}
    assert got["MBR_upper"] == ([], [])
    assert got["mbr_clm_link"] == (["mbr", "clm"], ["Ipaddress", "lastname", "dept", "salary", "firstname"])


def test_rule_schema_check_statuses(spark, field_rules):
    bound = spark.createDataFrame([("mbr", "ipaddress"), ("mbr", "lastname"), ("clm", "salary")],
                                  "family string, column_name string")
    got = {r.line_no: r.status for r in rules.rule_schema_check(field_rules, bound).collect()}
    assert got == {1: "ok", 2: "conflict", 3: "conflict", 4: "ok", 5: "missing_field", 6: "unknown_token", 7: "ok"}


def test_rule_matrix_pivots_trimmed_tokens(spark):
    lines = spark.createDataFrame([("mbr", " Email", "digest ", 1), ("clm", "email", "", 2), ("mbr", "EMAIL", "hmac", 3)],
                                  "family string, field_name string, rule_token string, line_no int")
    row = rules.rule_matrix(lines).collect()
    assert [tuple(r) for r in row] == [("email", "hmac", "", None)]


def test_catalog_conflicts_count_null_as_a_client(catalog):
    got = {r.tablename: tuple(r)[1:] for r in config.catalog_conflicts(catalog).collect()}
    assert got == {"mbr_History": (2, 2, None), "clm_History": (2, 1, "client_b")}


def test_substitute_from_table_uses_exact_keys(spark):
    data = spark.createDataFrame([("Sales",), ("sales",), ("Nursing",), (None,)], "dept string")
    aliases = spark.createDataFrame([("Sales", "a", 1), ("Sales", "b", 2), ("Nursing ", "n", 3), ("sales", None, 4)],
                                    "dept string, alias string, line_no int")
    out = rules.substitute_from_table(data, "dept", config.load_dictionary(aliases), "dept", "alias", "m")
    assert sorted((r.dept or "", r.m or "") for r in out.collect()) == [("", ""), ("Nursing", ""), ("Sales", "b"),
                                                                        ("sales", "")]


def test_stamp_gives_typed_literals(catalog):
    out = routing.stamp(catalog.select("tablename"), None, [], "2024-01-01 00:00:00")
    assert dict(out.dtypes)["run_label"] == "string"
    assert dict(out.dtypes)["crf_columns_list"] == "array<string>"
    assert out.first().crf_columns_list == []


def test_masks_from_rules_match_the_mask_functions(people):
    out = rules.apply_rules_strict(people, _lines(("Url", "base64")))
    expected = people.select(masks.base64_text("Url").alias("Url"))
    assert [r.Url for r in out.collect()] == [r.Url for r in expected.collect()]
