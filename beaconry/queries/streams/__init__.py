"""Run the streaming jobs on recorded input. Each returns its output table once all input is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beaconry.analytics.position_rollups import POSITIONS_5M_INPUT_COLUMNS
from beaconry.analytics.status_rollups import UPTIME_INPUT_COLUMNS
from beaconry.analytics.takeoffs import TRACK_INPUT_COLUMNS
from beaconry.functions.time import Span
from beaconry.plans import catalog
from beaconry.plans.change_log import ChangeLog
from beaconry.plans.tables import Table
from beaconry.queries.sandbox import DEFAULT_AS_OF, create_sandbox_warehouse
from beaconry.streaming import alerts, rollups
from beaconry.streaming.changes import follow_changes
from beaconry.streaming.logbook import follow_logbook
