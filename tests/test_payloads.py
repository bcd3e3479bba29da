"""JSON payloads: validation, field extraction and the nested order total."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordersync.functions import payloads
from ordersync.plans.presets import food_payload_fields, grocery_payload_fields

P, Q = '"itemBasePrice"', '"quantity"'

# Billed-items arrays and the order value each must give.
ORDER_TOTAL_CASES = [
    (f'[{{"bill":{{{P}:10.5,{Q}:2}}}},{{"bill":{{{P}:4,{Q}:3}}}}]', 33.0),
    (f'[{{"bill":{{{P}:10.5}}}},{{"bill":{{{P}:4,{Q}:3}}}}]', 12.0),
    (f'[{{"bill":{{{P}:10.5,{Q}:null}}}},{{"bill":{{{P}:4,{Q}:3}}}}]', 0.0),
    (f'[{{"bill":{{{P}:"10.5",{Q}:2}}}},{{"bill":{{{P}:4,{Q}:3}}}}]', 0.0),
    (f'[{{"bill":{{{P}:true,{Q}:2}}}}]', 0.0),
    (f'[{{"bill":{{{P}:1,{Q}:1,"bill":{{{P}:2,{Q}:2}}}}}}]', 5.0),
    (f'[{{"combo":[{{"bill":{{{P}:4,{Q}:3}}}}]}}]', 12.0),
    (f'[{{"combo":[[{{"x":{{"bill":{{{P}:1,{Q}:2}}}}}}]]}}]', 2.0),
    (f'[{{"bill":null}},{{"bill":{{{P}:4,{Q}:3}}}}]', 12.0),
    (f'[{{"bill":[{{{P}:4,{Q}:3}}]}}]', 0.0),
    (f'[{{{P}:4,{Q}:3}}]', 0.0),
    (f'[{{"bill":{{"ItemBasePrice":4,{Q}:3}}}}]', 0.0),
    ("[]", 0.0),
    (f'[{{"bill":{{{P}:19.99,{Q}:3}}}}]', 59.96999931335449),
]


def _grocery_payload(items: str | None) -> str | None:
    return None if items is None else '{"type":"grocery","bill":{"billedItems":' + items + "}}"


@pytest.mark.parametrize("items,expected", ORDER_TOTAL_CASES)
def test_order_total(spark, items, expected):
    df = spark.createDataFrame([(_grocery_payload(items),)], "m string")
    assert df.select(payloads.nested_line_item_total("m")).first()[0] == expected


@pytest.mark.parametrize("text", [None, "", "{", '{"bill":{"billedItems":[{"bill":', "null", "[1,2]"])
def test_order_total_of_unusable_payload_is_zero(spark, text):
    df = spark.createDataFrame([(text,)], "m string")
    assert df.select(payloads.nested_line_item_total("m")).first()[0] == 0.0


@pytest.mark.parametrize(
    "text,reason",
    [
        (None, "null"),
        ("", "empty"),
        ("  \t ", "empty"),
        ('{"a": 1', "invalid"),
        ('{"a": 1} trailing', "invalid"),
        ('{"a": 1}]', "invalid"),
        ("[1, 2]", "invalid"),
        ('"text"', "invalid"),
        ('{"a":1,"a":2}', None),
        ('{"a": null, "b": "Śrīvale"}', None),
        ('  {"a": {"b": [1, 2]}}  ', None),
    ],
)
def test_payload_problem(spark, text, reason):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(payloads.payload_problem("s")).first()[0] == reason


def test_food_fields(spark):
    # Made-up payloads covering case, number, quoted number, JSON null and a truncated document.
    rows = [
        ('{"areaDetails":{"name":" Hill View "},"cityDetails":{"name":"Östervik"},'
         '"financeDetails":{"orderRestaurantBill":249.5},'
         '"additionalInfo":{"cancellationMeta":{"cancelOrderRequest":{"responsible_id":2}}},"orderType":"REGULAR"}',),
        ('{"CityDetails":{"name":"x"},"financeDetails":{"orderRestaurantBill":"249.5"},"orderType":null}',),
        ('{"financeDetails":{"orderRestaurantBill":"NA"}}',),
        ('{"areaDetails":{"name":"a"},"financeDetails":{"orderRestaurantBill":7}',),
    ]
    out = food_payload_fields(spark.createDataFrame(rows, "order_details string")).collect()
    assert (out[0].area, out[0].city, out[0].gmv_total, out[0].canceled_reason, out[0].order_type) == (
        " Hill View ", "Östervik", 249.5, "2", "REGULAR")
    assert (out[1].city, out[1].gmv_total, out[1].order_type) == (None, 249.5, None)
    assert out[2].gmv_total is None
    assert (out[3].area, out[3].gmv_total) == (None, None)


def test_grocery_fields_and_items(spark):
    text = ('{"type":"grocery","storeId":"7","deliveryType":"SLOTTED",'
            '"deliveryDetails":{"startTime":1704079800,"endTime":"1704087000"},'
            '"storeInfo":{"cityId":1,"areaId":3},'
            '"bill":{"billedItems":[{"bill":{"itemBasePrice":10.5,"quantity":2}},{"bill":{"itemBasePrice":4,"quantity":3}}]}}')
    row = grocery_payload_fields(spark.createDataFrame([(text,)], "metadata string"), with_items=True).first()
    assert (row.dp_order_type, row.store_id, row.delivery_type, row.delivery_slot, row.city, row.zone, row.gmv) == (
        "grocery", "7", "SLOTTED", "9-11", "1", "3", 33.0)
    parsed = spark.createDataFrame([(row.billed_items,)], "s string").select(
        F.to_json(F.parse_json("s"))).first()[0]
    assert parsed == '[{"bill":{"itemBasePrice":10.5,"quantity":2}},{"bill":{"itemBasePrice":4,"quantity":3}}]'


def test_bill_summary_counts_bad_bills(spark):
    items = f'[{{"bill":{{{P}:"1",{Q}:2}}}},{{"bill":{{{P}:4,{Q}:3}}}},{{"bill":{{{P}:2,{Q}:null}}}}]'
    df = spark.createDataFrame([(_grocery_payload(items),)], "m string")
    doc = payloads.parse_json_object("m")
    row = df.select(payloads.bill_summary(doc, payloads.container_count("m")).alias("s")).first().s
    assert (row.bad_bills, row.good_total) == (2, 12.0)


def test_repeated_key_is_not_quarantined(spark):
    texts = ['{"a": 1, "a": 2}', "{'a': 1}", '{"a": 1, "a": 2} x', '{"a": 1, "a": ', '["a"]']
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in frame.select(payloads.payload_problem("t")).collect()]
    assert got == [None, "invalid", "invalid", "invalid", "invalid"]


@pytest.mark.parametrize("number", ["7", "7.0", "1e3", "1.50", "-0.5", "2E+2", "12345678901234567890.10", "0"])
def test_numbers_keep_their_spelling(spark, number):
    other = f'"x": {{"orderType": 3.25, "cityId": 3.25}}'
    food = spark.createDataFrame([(f'{{{other}, "orderType": {number}, "cityDetails": {{"name": "{number}"}}}}',)], "order_details string")
    got = food_payload_fields(food).first()
    assert (got.order_type, got.city) == (number, number)
    grocery = spark.createDataFrame([(f'{{{other}, "type": "7", "storeId" : {number}, "storeInfo": {{"cityId":{number}}}}}',)], "metadata string")
    got = grocery_payload_fields(grocery).first()
    assert (got.store_id, got.city, got.dp_order_type) == (number, number, "7")
