"""Job parameters, CSV input and the command line that passes them on."""

import os

import pytest

from shoplens.__main__ import main
from shoplens.jobs import analytics, histories, models

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
# Shop events made up for this test: brand oak is carted three times and bought once.
ROWS = [
    "2031-05-06 10:00:00 UTC,cart,1,11,garden.rake,oak,5.0,901,first",
    "2031-05-06 10:01:00 UTC,cart,1,11,garden.rake,oak,5.0,901,first",
    "2031-05-06 10:02:00 UTC,purchase,1,11,garden.rake,oak,5.0,901,first",
    "2031-05-06 11:00:00 UTC,cart,2,11,garden.hoe,oak,4.0,902,second",
    "2031-05-06 11:05:00 UTC,view,3,12,kitchen.pan,iron,9.0,902,second",
]


@pytest.fixture()
def export(scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write("\n".join([HEADER, *ROWS]) + "\n")
    return path


def test_jobs_answer_for_the_given_values(spark, export):
    assert [r.event_type for r in analytics.session_journey(spark, export, session_id="second").collect()] == ["cart", "view"]
    assert analytics.user_history_lookup(spark, export, user_id=902).count() == 2
    brands = analytics.cart_abandonment_by_brand(spark, export, category="garden", min_carts=2).collect()
    assert [(r.brand, r.cart_count, r.purchase_count) for r in brands] == [("oak", 3, 1)]
    assert analytics.cart_abandonment_by_brand(spark, export, category="garden", min_carts=3).count() == 0
    assert analytics.cart_abandonment_by_category(spark, export, min_carts=2).first().category == "garden"
    assert {r.user_id for r in histories.cart_user_histories(spark, export, n_users=1).collect()} == {901}


def test_uploaded_file_is_scored(spark, sf0001, scratch):
    path = os.path.join(scratch, "upload.csv")
    with open(path, "w") as f:
        f.write("\n".join([HEADER + ",for_prediction", *(f"{row},{int(',cart,' in row)}" for row in ROWS)]) + "\n")
    models.train_purchase_model(spark, sf0001)
    assert {r.user_id for r in models.score_users(spark, sf0001, requests=path).collect()} == {901, 902}


def test_command_line_passes_parameters(spark, export, capsys):
    main(["analytics.user_history_lookup", export, "--set", "user_id=901"])
    assert "first" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["analytics.event_funnel", export, "--set", "nothing=1"])
