"""Jobs without reference SQL, checked against plain-Python brute force on real tables."""

from __future__ import annotations

import collections
import hashlib
import hmac

from cloakwork.plans import rules
from cloakwork.sources.tables import read_table


def _shift(text):
    if text is None:
        return None
    return "".join(chr((65 if ch.isupper() else 97) + (ord(ch) + 4 - (65 if ch.isupper() else 97)) % 26)
                   for ch in text)


def _digest_literal(text):
    if text is None:
        return None
    h = hashlib.md5(text.encode("utf-8"))
    h.update(text.encode("utf-8"))
    return repr(h.digest())


def _digest_hex(text):
    return None if text is None else hashlib.md5((text + text).encode("utf-8")).hexdigest()


def _token(value):
    return None if value is None else hmac.new(b"abc", str(value).encode(), hashlib.sha256).hexdigest()


def test_apply_rules_compat_matches_python(spark, sf0001):
    members = read_table(spark, sf0001, "member_history").collect()
    got = rules.apply_rules_compat(spark, sf0001)
    assert got.columns == ["member_id", "record_ts", "Hashed_urlipaddress", "Hashed_Emailemail", "Hashed_Emailphone"]
    expected = collections.Counter((m.member_id, m.record_ts, _shift(m.ipaddress), _digest_literal(m.email), None)
                                   for m in members)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected


def test_chain_rule_sets_matches_python(spark, sf0001):
    claims = read_table(spark, sf0001, "claim_history").collect()
    got = rules.chain_rule_sets(spark, sf0001)
    assert got.columns == ["claim_id", "received_ts", "Hashed_urlIpaddress", "Hashed_Emailemail", "Hashed_Emailphone",
                           "Hashed_urlsalary", "Hashed_Emailfirstname", "Hashed_urlnotes", "Hashed_urlurl"]
    expected = collections.Counter(
        (c.claim_id, c.received_ts, _shift(c.ipaddress), _digest_literal(c.email), None, None, None, None,
         _shift(c.url)) for c in claims)
    assert collections.Counter(tuple(r) for r in got.collect()) == expected


def test_leak_scan_matches_python(spark, sf0001):
    claims = read_table(spark, sf0001, "claim_history").collect()
    masks = {"member_id": _token, "firstname": lambda v: None, "lastname": _digest_hex, "salary": lambda v: None,
             "ipaddress": _shift, "url": _shift, "email": _digest_hex, "sin": lambda v: None, "notes": lambda v: None}
    expected = {}
    for column, mask in masks.items():
        clear = {str(getattr(c, column)) for c in claims if getattr(c, column) is not None}
        masked = [mask(getattr(c, column)) for c in claims]
        masked = [m for m in masked if m is not None]
        expected[column] = (len(masked), sum(1 for m in masked if m in clear))
    got = {r.column_name: (r.masked_cells, r.leaked_cells) for r in rules.leak_scan(spark, sf0001).collect()}
    assert got == expected
