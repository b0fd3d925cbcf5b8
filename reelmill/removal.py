"""Delete users from a store's clean and result tables without needing the source files."""

from pyspark.sql import DataFrame

from reelmill import batch
from reelmill.operators.frames import union_all
from reelmill.operators.joins import lookup_join
from reelmill.schemas import StarSchema
from reelmill.session import run_concurrently
from reelmill.sinks.store import Store, StoredTable, WriteVerificationError
from reelmill.workspace import materialize, scratch_scope


def remove_users(store: Store, users: DataFrame) -> bool:
    """Delete the profiles and ratings of each `user_id` in `users`; return whether any existed.

    The store's last run must have persisted its clean tables. Movie averages and the top ten are
    recomputed from the remaining ratings using that run's thresholds. Duplicate, null and unknown
    ids are ignored. Profiles are deleted last, so retrying after a crash completes the deletion.

    Older table versions still contain the users until their `superseded_folders` are removed.
    """
    result_tables = batch.set_up_result_tables(store)
    clean_tables = StarSchema(
        *(store.find(f"clean_{name}") for name in StarSchema._fields)
    )
    if None in clean_tables:
        raise LookupError(
            f"{store.location} has no clean tables; run the batch with keep_clean."
        )
    dependent_tables = [
        t
        for t in (clean_tables.ratings, *result_tables.values())
        if "user_id" in t.spec.columns
    ]

    with scratch_scope():
        ids_to_delete = materialize(users.select("user_id").distinct(), "listed-users")

        def has_users_to_delete() -> bool:
            stored_ids = (
                table.read().select("user_id")
                for table in (clean_tables.users, *dependent_tables)
            )
            return (
                not union_all(stored_ids)
                .distinct()
                .join(ids_to_delete, "user_id", "left_semi")
                .isEmpty()
            )

        def delete_from(table: StoredTable) -> None:
            table.replace(
                lookup_join(table.read(), ids_to_delete, "user_id", "left_anti")
            )

        if not has_users_to_delete():
            return False
        run_concurrently(store.spark, delete_from, dependent_tables)
        remaining = StarSchema(*(table.read() for table in clean_tables))
        movie_queries = [batch.AVERAGES, batch.TOP_TEN]
        recomputed = batch.answers_from(
            remaining, movie_queries, batch.get_last_thresholds(store)
        )
        for name, df in recomputed.items():
            result_tables[name].replace(df)
            result_tables[name].confirm(df)
        delete_from(clean_tables.users)
        if has_users_to_delete():
            raise WriteVerificationError("A removed user was read back.")
    return True
