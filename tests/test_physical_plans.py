"""Tests for the physical plan properties that jobs need to run reliably on a cluster."""

from types import SimpleNamespace

import pytest

from clicksieve.analytics.audience import weekly_retention
from clicksieve.datasets import CLICKS
from clicksieve.operators.cleansing import get_accepted_rows
from clicksieve.operators.messages import unpack_delimited, unpack_json
from clicksieve.scratch import SHARED_FOLDER_SETTING, materialize, get_shared_folder
from clicksieve.sources.inputs import read_input
from tests.compare import get_physical_plan


@pytest.mark.parametrize(
    ("unpack", "parser"), [(unpack_delimited, "split("), (unpack_json, "from_json(")]
)
def test_message_is_parsed_once(spark, small_shop, unpack, parser):
    clicks = get_accepted_rows(
        unpack(read_input(spark, small_shop, "click_topic"), CLICKS.columns), CLICKS
    )
    assert get_physical_plan(clicks).count(parser) == 1


def test_materialize_writes_to_shared_folder(spark):
    (path,) = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in path


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
