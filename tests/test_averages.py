"""Moving averages: warm-up, NULL closes, half-even rounding, order and partition independence."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_EVEN, Decimal

from marketsignals.operators.indicators import moving_averages

from .series import bars_frame


def values(df, col):
    return [r[col] for r in df.orderBy("trade_date").collect()]


def test_warm_up(spark):
    out = moving_averages(bars_frame(spark, [1, 2, 3, 4, 5, 6]), windows=(5,))
    assert values(out, "ma5") == [None] * 4 + [Decimal("3.00"), Decimal("4.00")]


def test_null_close_blanks_the_next_n(spark):
    out = moving_averages(bars_frame(spark, [1, 2, 3, 4, 5, None, 7, 8, 9, 10, 11]), windows=(5,))
    got = values(out, "ma5")
    assert got[4] == Decimal("3.00") and got[10] == Decimal("9.00")
    assert all(v is None for i, v in enumerate(got) if i not in (4, 10))


def test_half_even(spark):
    down = moving_averages(bars_frame(spark, [1.00] * 9 + [1.05]), windows=(10,))
    up = moving_averages(bars_frame(spark, [1.00] * 9 + [1.15]), windows=(10,))
    assert values(down, "ma10")[-1] == Decimal("1.00")
    assert values(up, "ma10")[-1] == Decimal("1.02")


def test_input_order_and_partitions_do_not_matter(spark):
    closes = [10.5, 11.25, 9.75, 12.0, 13.5, 12.25, 11.0, 10.0, 9.5, 9.0, 12.75, 13.0]
    bars = bars_frame(spark, closes, "A").unionByName(bars_frame(spark, closes[::-1], "B"))
    base = sorted(moving_averages(bars).collect())
    shuffled = sorted(moving_averages(bars.repartition(5).orderBy("close")).collect())
    assert base == shuffled
    a_alone = sorted(moving_averages(bars_frame(spark, closes, "A")).collect())
    assert a_alone == [r for r in base if r["symbol"] == "A"]


def test_rounding_equals_exact_division(spark):
    chance = random.Random(7)
    closes = [chance.choice([99999999.99, -99999999.99, 0.01, -0.03, round(chance.uniform(-9, 9), 2)]) for _ in range(400)]
    exact = [Decimal(str(c)) for c in closes]
    for n in (5, 20, 240):
        means = [None] * (n - 1) + [
            (sum(exact[i - n : i]) / n).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for i in range(n, len(exact) + 1)
        ]
        assert values(moving_averages(bars_frame(spark, closes), windows=(n,)), f"ma{n}") == means


def test_the_jvm_compiles_the_code_of_all_averages(spark):
    out = moving_averages(bars_frame(spark, [1, 2, 3]))
    out.collect()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(out._jdf.queryExecution().executedPlan())
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    # The JVM only interprets methods of more than 8,000 bytes.
    assert sizes and max(sizes) <= 8000
