"""The classification rules as SQL functions."""

from rxlake.functions import taxonomy
from rxlake.plans import jobs


def test_functions_give_what_the_models_hold(spark, odd):
    wh = jobs.attached_warehouse(spark, odd, "function-models")
    wh.materialize_marts()
    want = {}
    for r in wh.model("dim_geography").collect():
        want["state_name", r["state_code"], None] = r["state_name"]
        want["state_region", r["state_code"], None] = r["region"]
    for r in wh.model("dim_specialty").collect():
        want["specialty_group", r["specialty"], None] = r["specialty_group"]
    for r in wh.model("mart_brand_generic_summary").collect():
        want["brand_generic", r["brnd_name"], r["gnrc_name"]] = r["brand_generic"]
    want["state_name", None, None] = want["state_region", None, None] = taxonomy.OTHER_STATE
    got = jobs.sql_functions(spark, odd).collect()
    assert {tuple(r[:3]): r["result"] for r in got} == want and len(got) == len(want)


def test_functions_take_any_value(spark):
    wh = jobs.new_warehouse(spark, "any-value")
    call = wh.create_functions()
    row = spark.sql(f"""SELECT {call['state_name']}('TX'), {call['state_name']}('tx'), {call['state_region']}(NULL),
        {call['specialty_group']}(NULL), {call['brand_generic']}('a', NULL), {call['brand_generic']}('a', 'a')""").first()
    assert tuple(row) == ("Texas", taxonomy.OTHER_STATE, taxonomy.OTHER_STATE, "Unknown", "Brand", "Generic")
