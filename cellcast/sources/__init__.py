"""Readers and writers for observation, template, prediction and feed tables."""

from cellcast.sources.observations import (
    FEED_SCHEMA,
    OBSERVATION_COLUMNS,
    SUBMISSIONS_SCHEMA,
    TEMPLATE_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    read_csv_table,
    read_feed,
    read_raw_observations,
    read_submissions,
    read_table,
    read_template,
    read_test,
    read_train,
    stack_splits,
    tagged_rows,
    unstack_splits,
)

__all__ = [
    "FEED_SCHEMA",
    "OBSERVATION_COLUMNS",
    "SUBMISSIONS_SCHEMA",
    "TEMPLATE_SCHEMA",
    "TEST_SCHEMA",
    "TRAIN_SCHEMA",
    "read_csv_table",
    "read_feed",
    "read_raw_observations",
    "read_submissions",
    "read_table",
    "read_template",
    "read_test",
    "read_train",
    "stack_splits",
    "tagged_rows",
    "unstack_splits",
]
