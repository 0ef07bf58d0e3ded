"""Saved-selection matching against a plain Python check, on rows built here."""

from __future__ import annotations

from riskfold.operators import selections as sel

DIMS = ("INCOME_SEGMENT", "CODE_GENDER", "CREDIT_RISK_BAND", "ANNUITY_RISK_BAND")


def _mart(spark):
    rows = []
    for i, (seg, g, cb, ab, y) in enumerate([
        ("Low Income", "F", "Low Credit Burden", "Low Repayment Burden", 0),
        ("Low Income", "M", "High Credit Burden", "Unknown", 1),
        ("High Income", "F", "Medium Credit Burden", "High Repayment Burden", 1),
        ("High Income", "XNA", "Low Credit Burden", "Low Repayment Burden", 0),
        ("Medium Income", "F", "Unknown", "Unknown", 0),
        ("Medium Income", "F", "Unknown", "Unknown", 0),
    ]):
        rows.append((i, y, 1000.0 * (i + 1), seg, g, cb, ab, "Secondary", "Drivers" if i % 2 else " Drivers"))
    return spark.createDataFrame(
        rows,
        "SK_ID_CURR long, TARGET int, AMT_CREDIT double, INCOME_SEGMENT string, CODE_GENDER string, "
        "CREDIT_RISK_BAND string, ANNUITY_RISK_BAND string, NAME_EDUCATION_TYPE string, OCCUPATION_TYPE string",
    )


SELECTIONS = [
    (1, "INCOME_SEGMENT", "Low Income"),
    (1, "INCOME_SEGMENT", "Low Income"),           # repeated row changes nothing
    (2, "CODE_GENDER", None),                      # a list of only nulls allows nothing
    (3, "CODE_GENDER", "F"), (3, "CODE_GENDER", None),  # a null beside real values adds nothing
    (4, "SOMETHING_ELSE", "x"),                    # unknown dimension: everything non-null passes
    (5, "CREDIT_RISK_BAND", " Low Credit Burden"),  # white space counts
]


def _selections(spark):
    return spark.createDataFrame(
        [(sid, None, "analyst", d, v) for sid, d, v in SELECTIONS],
        "SELECTION_ID long, SAVED_AT timestamp, SAVED_BY string, DIMENSION string, VALUE string",
    )


def _expected(mart_rows):
    allowed = {}
    for sid, d, v in SELECTIONS:
        allowed.setdefault(sid, {})
        if d in DIMS:
            allowed[sid].setdefault(d, set())
            if v is not None:
                allowed[sid][d].add(v)
    out = {}
    for sid, rules in allowed.items():
        out[sid] = sorted(
            r["SK_ID_CURR"] for r in mart_rows
            if all(r[d] is not None and (d not in rules or r[d] in rules[d]) for d in DIMS)
        )
    return out


def test_selection_rows_match_plain_rules(spark):
    mart, selections = _mart(spark), _selections(spark)
    got = {}
    for r in sel.selection_rows(mart, selections).collect():
        got.setdefault(r["SELECTION_ID"], []).append(r["SK_ID_CURR"])
    want = _expected(mart.collect())
    assert {k: sorted(v) for k, v in got.items()} == {k: v for k, v in want.items() if v}


def test_a_mart_row_is_looked_up_once_for_all_selections(spark, monkeypatch):
    stored, lookup = [], sel.stored_lookup
    monkeypatch.setattr(sel, "stored_lookup", lambda df: stored.append(lookup(df)) or stored[-1])
    rows = sel.selection_rows(_mart(spark), _selections(spark))
    matched = [tuple(r) for r in stored[-1].select(*DIMS).collect()]
    assert len(matched) == len(set(matched)) == 5
    assert rows.count() > 6


def test_selection_kpis_cover_every_selection(spark):
    mart, selections = _mart(spark), _selections(spark)
    kpis = {r["SELECTION_ID"]: r for r in sel.selection_kpis(mart, selections).collect()}
    assert set(kpis) == {1, 2, 3, 4, 5}
    assert kpis[2]["Total_Customers"] == 0 and kpis[2]["Default_Rate_Percent"] is None
    assert kpis[2]["Default_Customers"] == 0 and kpis[2]["Average_Credit"] is None
    assert kpis[1]["Total_Customers"] == 2 and kpis[1]["Default_Rate_Percent"] == 50.0
    assert kpis[4]["Total_Customers"] == 6 and kpis[4]["Average_Credit"] == 3500.0
    assert kpis[5]["Total_Customers"] == 0


def test_selection_segment_rates_and_top_groups(spark):
    mart, selections = _mart(spark), _selections(spark)
    rates = {(r["SELECTION_ID"], r["group_column"], r["group_value"]): r["Default_Rate_Percent"]
             for r in sel.selection_segment_rates(mart, selections).collect()}
    assert rates[(3, "INCOME_SEGMENT", "High Income")] == 100.0
    top = [(r["rank_no"], r["OCCUPATION_TYPE"]) for r in
           sel.selection_top_groups(mart, selections, "OCCUPATION_TYPE", 15).where("SELECTION_ID = 4").orderBy("rank_no").collect()]
    # Both spellings default one in three; the tie goes to the smaller string, " Drivers".
    assert top == [(1, " Drivers"), (2, "Drivers")]
