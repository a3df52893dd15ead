"""Ingest the customer update feed, applying each load once and reporting late arrivals.

The dimension records its last applied load as a high-water mark, and a ledger stores a fingerprint
of every applied load, so the feed can safely resend old loads. Old loads missing from the ledger
(out of order or split in two) are quarantined; `customer_updates.repair_history` can apply them.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salestrata.functions.identity import fingerprint
from salestrata.functions.times import time_literal
from salestrata.layers import customer_updates, customers
from salestrata.layers.customer_updates import LAST_LOAD_MARKER
from salestrata.operators.joins import lookup
from salestrata.schemas import CUSTOMER_UPDATES_SCHEMA
from salestrata.sources.scratch import materialize
from salestrata.sources.tables import CommitMarkers, Table, Warehouse

LATE_UPDATES_TABLE = "customer_late_updates"

_LEDGER_TABLE = "customer_update_loads"
_LOAD = "ingestion_timestamp"

_log = logging.getLogger(__name__)


def merge_as_batch(
    warehouse: Warehouse, updates: DataFrame, markers: CommitMarkers
) -> Table:
    """Merge the entire feed as a single batch into a dimension with no updates applied yet."""
    if last_load_time := _update_ledger(
        warehouse.helper_table(_LEDGER_TABLE), _fingerprint_loads(updates)
    ):
        markers = {**markers, LAST_LOAD_MARKER: last_load_time.isoformat()}
    return customer_updates.merge_batch(
        warehouse.table(customers.TABLE), updates, marks=markers
    )


def replay(warehouse: Warehouse, updates: DataFrame) -> Table:
    """Merge the feed's new loads in order and quarantine late-arriving ones."""
    dim_customer = warehouse.table(customers.TABLE)
    ledger = warehouse.helper_table(_LEDGER_TABLE)
    loads = materialize(_fingerprint_loads(updates))
    if LAST_LOAD_MARKER in dim_customer.marks and ledger.exists():
        high_water_mark = datetime.fromisoformat(dim_customer.marks[LAST_LOAD_MARKER])
        is_old = col(_LOAD) <= time_literal(high_water_mark)
        # Entries past the high-water mark come from a run that failed before updating the dimension.
        applied = ledger.read().filter(is_old)
        _quarantine_late_updates(
            warehouse, updates, loads.filter(is_old).subtract(applied).select(_LOAD)
        )
        loads = applied.union(loads.filter(~is_old))
    _update_ledger(ledger, loads)
    return customer_updates.replay_loads(dim_customer, updates)


def _update_ledger(ledger: Table, loads: DataFrame) -> datetime | None:
    """Overwrite the ledger with `loads` if they differ, and return the latest load time."""
    ledger_fingerprint, last_load_time = loads.agg(
        fingerprint(*loads.columns), F.max(_LOAD)
    ).first()
    if not ledger.has({"entries": ledger_fingerprint}):
        ledger.replace(loads, marks={"entries": ledger_fingerprint})
    return last_load_time


def _fingerprint_loads(updates: DataFrame) -> DataFrame:
    return updates.groupBy(_LOAD).agg(
        fingerprint(*CUSTOMER_UPDATES_SCHEMA).alias("fingerprint")
    )


def _quarantine_late_updates(
    warehouse: Warehouse, updates: DataFrame, late_loads: DataFrame
) -> None:
    if late_loads.isEmpty():
        return
    table = warehouse.table(LATE_UPDATES_TABLE)
    late_updates = lookup(updates, late_loads, [_LOAD], "inner").select(
        *CUSTOMER_UPDATES_SCHEMA
    )
    new_rows = materialize(
        late_updates.subtract(table.read())
        if table.exists()
        else late_updates.distinct()
    )
    if count := new_rows.count():
        table.append(new_rows)
        _log.warning(
            "%d customer updates came after later loads; see %s", count, table.name
        )
