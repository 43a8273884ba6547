"""Bodies and cells are parsed once, however many filters read what comes out."""

import json

from marketsignals.operators.bars import split_rows
from marketsignals.operators.responses import CELL_COLUMNS, landed, run_choices
from marketsignals.schemas import EXCHANGE_RESPONSES


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_body_is_parsed_once_for_choices(spark):
    choices = run_choices(landed(spark.createDataFrame([], EXCHANGE_RESPONSES).repartition(2)))
    assert plan_of(choices).lower().replace("_", "").count("parsejson") == 1


def test_cells_are_cleaned_once_for_accepted_rows(spark):
    columns = "symbol string, month date, response_id bigint, position int, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
    row = ("1101", None, 1, 0, "113/01/02", "1,000", "2,000.5", "10", "11", "9", "▼10.5", "--", "3")
    accepted, _ = split_rows(spark.createDataFrame([row], columns).repartition(2))
    assert plan_of(accepted).count("translate(") == 1
    found = accepted.first()
    assert (found["shares"], float(found["turnover"]), float(found["close"]), found["change"]) == (1000, 2000.5, -10.5, None)


def test_bodies_of_texts_are_not_searched_for_numbers(spark):
    empty = spark.createDataFrame([], EXCHANGE_RESPONSES).repartition(2)
    plan = plan_of(landed(empty, with_rows=True))
    assert "ARRAY<ARRAY<STRING>>" in plan[: plan.index("RLIKE(body")]
    # Payload rows made up for the test: texts only, numbers among texts, and elements that are no rows.
    texts = '[["113/01/02", "1,000", null], null]'
    numbers = '[["113/01/02", 1.50, 1e3], [2.0]]'
    mixed = '[["113/01/02", "1,0"], {"a": 1}, 5]'
    bodies = [f'{{"a": [1.50], "data": {data}, "stat": "OK"}}' for data in (texts, numbers, mixed)]
    rows = [(i, 1, "1101", None, 1, 200, None, body) for i, body in enumerate(bodies)]
    found = landed(spark.createDataFrame(rows, EXCHANGE_RESPONSES), with_rows=True).orderBy("response_id").collect()
    assert json.loads(texts) == found[0]["rows"]
    assert found[1]["rows"] == [["113/01/02", "1.50", "1e3"], ["2.0"]]
    assert found[2]["rows"] == [["113/01/02", "1,0"], None, None]
