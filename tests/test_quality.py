from refinery.schema import LANDING_SCHEMA


def test_contract_rules_cover_twenty_checks(spark, sf001):
    from refinery.plans import listings

    rows = listings.layer_contract_checks(spark, sf001).collect()
    assert len(rows) == 20
    assert {r["layer"] for r in rows} == {"landing", "bronze", "silver", "gold"}


def test_landing_schema_is_nineteen_columns():
    assert len(LANDING_SCHEMA.names) == 19
