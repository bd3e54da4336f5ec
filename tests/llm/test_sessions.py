from __future__ import annotations

from tests.llm.corpus import create_documents_df
from threadlens.llm.sessions import (
    LOW_FOOTPRINT_SETTINGS,
    create_low_footprint_session,
    rebind_to_session,
)
from threadlens.llm.tasks import map_slices


def test_low_footprint_session_inherits_config_and_results_rebind_to_caller(
    spark, tmp_path
):
    caller_session = spark.newSession()
    batch_conf_key = next(iter(LOW_FOOTPRINT_SETTINGS))
    caller_session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path)
    )
    caller_session.conf.set(batch_conf_key, "1m")
    original_conf = caller_session.conf.getAll
    low_footprint_session = create_low_footprint_session(caller_session)
    rebound_df = rebind_to_session(caller_session, low_footprint_session.range(3))
    assert (
        low_footprint_session.conf.getAll == LOW_FOOTPRINT_SETTINGS | original_conf
        and caller_session.conf.getAll == original_conf
    )
    assert rebound_df.sparkSession is caller_session and rebound_df.count() == 3


def test_operators_do_not_modify_session_config(spark):
    caller_session = spark.newSession()
    caller_session.conf.unset(next(iter(LOW_FOOTPRINT_SETTINGS)))
    original_conf = caller_session.conf.getAll
    map_slices(
        create_documents_df(caller_session, [(1, "text")]),
        lambda batch: [batch["doc_id"]],
        "doc_id long",
    ).collect()
    assert caller_session.conf.getAll == original_conf
