"""The activation model on made-up users whose channel drives activation."""

import pyspark.sql.functions as F

from onboardlens.plans import activation


def test_held_out_ranking_beats_chance(spark):
    # Made-up users for the test: 'Referral' users activate far more often.
    rows = []
    for i in range(4000):
        channel = ["Referral", "Paid Search", "Social", "Organic"][i % 4]
        activated = (i * 7919) % 100 < (80 if channel == "Referral" else 20)
        rows.append((i, "DE" if i % 3 else "AT", ["iOS", "Web"][i % 2], channel,
                     f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 10:00:00", activated))
    dim = spark.createDataFrame(rows, "user_id long, country string, device string, "
                                      "marketing_channel string, s string, has_card_activated boolean") \
        .withColumn("signup_at", F.to_timestamp_ntz("s")).drop("s")
    scored = activation.activation_propensity(dim).where(~F.col("in_training"))
    pos = [r.activation_probability for r in scored.where("activated").collect()]
    neg = [r.activation_probability for r in scored.where("not activated").collect()]
    assert pos and neg
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    # With these rates a perfect model ranks at about 0.75 (ties within a
    # channel count half); chance is 0.5.
    assert wins / (len(pos) * len(neg)) > 0.65


def test_scores_every_user_once(spark):
    from onboardlens import jobs
    from tests.conftest import data_dir
    d = data_dir("sf0.001")
    scored = jobs.activation_propensity(spark, d)
    users = spark.read.parquet(f"{d}/app_users.parquet")
    assert scored.count() == users.count() == scored.select("user_id").distinct().count()
    probs = [r.activation_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    share = scored.where("in_training").count() / len(probs)
    assert 0.6 < share < 0.95
