"""Users over time: changes and removal requests as one line of events per user key.

A change replaces the user's whole row, a removal makes the user absent.  Events go by
time; at equal times removals come after changes, and larger ids after smaller ones.
The stored row is older than all events.  Copies of an event share its id and count once.

Events are ordered without their purchase lists; values are attached afterwards, to the
events that need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.spend import purchase_total
from basketry.operators.users import user_amounts
from basketry.schemas import USER_COLUMNS, USER_KEY, USER_VALUES

EVENT_ORDER = ["at", "removal", "number"]


def events(changes: DataFrame, removals: DataFrame) -> DataFrame:
    """``country, id`` and the order of each event: its time, whether it is a removal, and its id."""
    changed = changes.select(*USER_KEY, F.col("changed_at").alias("at"), F.lit(False).alias("removal"), F.col("change_id").alias("number"))
    removed = removals.select(*USER_KEY, F.col("removed_at").alias("at"), F.lit(True).alias("removal"), F.col("removal_id").alias("number"))
    return changed.unionByName(removed).distinct()


def day_of(at: Column) -> Column:
    """The UTC day of a moment, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / 86_400_000_000).cast("int"))


def with_event_before(line: DataFrame) -> DataFrame:
    """Each event with the one just before it under the same key as the struct ``before`` (NULL for the first).

    Events are looked at within days, and each day's first event takes the last one of the key's
    day before from a summary with one row per key and day.  So the many events of a busy key
    are spread over as many tasks as it has days.
    """
    order = F.struct(*EVENT_ORDER)
    days = line.select(*USER_KEY, day_of(F.col("at")).alias("day"), order.alias("event"))
    own = days.withColumn("near", F.lag("event").over(Window.partitionBy(*USER_KEY, "day").orderBy("event")))
    last = days.groupBy(*USER_KEY, "day").agg(F.max("event").alias("last"))
    far = last.withColumn("far", F.lag("last").over(Window.partitionBy(*USER_KEY).orderBy("day"))).drop("last")
    return own.join(far, [*USER_KEY, "day"]).select(*USER_KEY, "event.*", F.coalesce("near", "far").alias("before"))


def users_at_removal(users: DataFrame, changes: DataFrame, removals: DataFrame) -> DataFrame:
    """One row per removal with the user's row as it stood when the removal took effect.

    ``found`` is false, and all values are NULL, for a user who was unknown or already gone.
    ``changed_at`` is the time of the change that gave the row, NULL for the stored row.
    """
    keys = removals.select(*USER_KEY).distinct()
    line = events(changes.join(keys, USER_KEY, "left_semi"), removals)
    asked = with_event_before(line).where("removal").select(
        F.col("number").alias("removal_id"), F.col("at").alias("removed_at"), *USER_KEY, "before"
    )
    found = F.lit(True).alias("found")
    by_change = asked.where("not before.removal").select("*", F.col("before.number").alias("change_id")).join(
        changes.select("change_id", "changed_at", *USER_VALUES, found), "change_id"
    )
    by_store = asked.where("before is null").join(users.select(*USER_COLUMNS, found), USER_KEY, "left").withColumn(
        "changed_at", F.lit(None).cast("timestamp")
    )
    gone = asked.where("before.removal")
    columns = ["removal_id", "removed_at", *USER_KEY, "found", "changed_at", *USER_VALUES]
    told = by_change.select(*columns).unionByName(by_store.select(*columns)).unionByName(gone, allowMissingColumns=True).select(*columns)
    # Copies of a change or of a stored row give equal rows.
    return told.dropDuplicates(["removal_id"]).withColumn("found", F.coalesce("found", F.lit(False)))


def users_per_day(users: DataFrame, changes: DataFrame, removals: DataFrame) -> DataFrame:
    """``day, country, users, total_spend`` at the end of each day from the first event to the last.

    Only the difference that a key's last event of a day makes to its state before is counted.  The
    differences are summed per country and day and then added up over the days, so no user is
    repeated for the days in between.
    """
    nothing = F.lit(0).cast("long")
    changed = changes.select(
        *USER_KEY, F.col("changed_at").alias("at"), F.lit(False).alias("removal"), F.col("change_id").alias("number"),
        F.lit(1).alias("present"), purchase_total("purchases").alias("spend"),
    )
    removed = removals.select(
        *USER_KEY, F.col("removed_at").alias("at"), F.lit(True).alias("removal"), F.col("removal_id").alias("number"),
        F.lit(0).alias("present"), nothing.alias("spend"),
    )
    state = F.struct(*EVENT_ORDER, "present", "spend")
    line = changed.unionByName(removed)
    span = line.select("at").agg(F.struct(day_of(F.min("at")).alias("first"), day_of(F.max("at")).alias("last"))).scalar()
    last = line.groupBy(*USER_KEY, day_of(F.col("at")).alias("day")).agg(F.max(state).alias("state"))
    stored = user_amounts(users).select(*USER_KEY, F.lit(None).cast("date").alias("day"), F.lit(1).alias("present"), F.col("total_amount").alias("spend"))
    states = last.select(*USER_KEY, "day", "state.present", "state.spend").unionByName(stored)
    by_day = Window.partitionBy(*USER_KEY).orderBy("day")
    more = lambda c: F.col(c) - F.coalesce(F.lag(c).over(by_day), nothing)
    moved = states.select("country", "day", more("present").alias("present"), more("spend").alias("spend"))
    # The stored rows stand from the first day on.
    per_day = moved.withColumn("span", span).where("span.first is not null").groupBy(
        "country", F.coalesce("day", "span.first").alias("day"), F.col("span.last").alias("last_day")
    ).agg(
        F.sum("present").alias("present"), F.sum("spend").alias("spend")
    )
    so_far = Window.partitionBy("country").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.col("last_day"))
    levels = per_day.select(
        "country", "day", until.alias("until"), F.sum("present").over(so_far).alias("users"), F.sum("spend").over(so_far).alias("total_spend")
    )
    return levels.where("users > 0").select(F.explode(F.sequence("day", "until")).alias("day"), "country", "users", "total_spend")


def change_sessions(changes: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Runs of a user's changes in which each comes at most ``gap_hours`` hours after the one before.

    Spark merges sessions in part before the shuffle, so a key with very many changes sends few rows.
    """
    once = changes.select(*USER_KEY, "change_id", "changed_at").distinct()
    # Sessions end just before their gap is over; changes have whole microseconds.
    session = F.session_window("changed_at", f"{gap_hours} hours 1 microsecond")
    return once.groupBy(*USER_KEY, session.alias("session")).agg(
        F.min("changed_at").alias("first_change"), F.max("changed_at").alias("last_change"), F.count(F.lit(1)).alias("changes")
    ).drop("session")


def restored_users(users: DataFrame, changes: DataFrame, removals: DataFrame) -> DataFrame:
    """Current users with missing values refilled by the last one known since their last removal.

    ``restored`` counts the fields that differ from the user's last row.  Purchases count as missing
    where the list has no items.
    """
    gone = removals.groupBy(*USER_KEY).agg(F.max("removed_at").alias("gone_at"))
    stored = users.select(*USER_COLUMNS, F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("long").alias("number"))
    changed = changes.select(*USER_COLUMNS, F.col("changed_at").alias("at"), F.col("change_id").alias("number"))
    # Rows move to their key once, before the last known values are set beside the last row.
    rows = stored.unionByName(changed).repartition(*USER_KEY).join(gone, USER_KEY, "left").where("gone_at is null or at > gone_at")
    place = [F.col("at"), F.col("number")]

    def last_known(name: str, known: Column) -> Column:
        return F.max(F.when(known, F.struct(*place, F.col(name).alias("value")))).alias(f"known_{name}")

    whole = F.max(F.struct(*place, *USER_VALUES)).alias("last")
    known = {c: F.col(c).isNotNull() for c in USER_VALUES} | {"purchases": F.size("purchases") > 0}
    latest = rows.groupBy(*USER_KEY).agg(whole, *(last_known(c, k) for c, k in known.items()))
    kept = {c: F.when(F.col(f"known_{c}").isNotNull(), F.col(f"known_{c}.value")).otherwise(F.col(f"last.{c}")) for c in USER_VALUES}
    differs = sum((F.when(~v.eqNullSafe(F.col(f"last.{c}")), 1).otherwise(0) for c, v in kept.items()), F.lit(0))
    return latest.select(*USER_KEY, *(v.alias(c) for c, v in kept.items()), differs.cast("int").alias("restored"))


def store_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every user and field that differs between two versions of the user store, one row per difference.

    Both have one row per key, repeated rows aside.  Purchase lists are compared by a digest of their
    contents, so the join moves no lists.
    """
    def side(users: DataFrame, name: str) -> DataFrame:
        listed = F.md5(F.to_json(F.struct("purchases"), {"ignoreNullFields": "false"}))
        row = F.struct("username", F.col("age").cast("string").alias("age"), "phonenumber", listed.alias("purchases"))
        return users.select(*USER_KEY, row.alias(name)).distinct()

    both = side(old, "old").join(side(new, "new"), USER_KEY, "full")
    null = F.lit(None).cast("string")
    row = lambda kind, a, b: F.struct(F.lit(kind).alias("difference"), a.alias("old_value"), b.alias("new_value"))
    fields = F.filter(F.array(*(
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row(c, *((null, null) if c == "purchases" else (F.col(f"old.{c}"), F.col(f"new.{c}")))))
        for c in USER_VALUES
    )), lambda d: d.isNotNull())
    found = F.when(F.col("old").isNull(), F.array(row("added", null, null))).when(F.col("new").isNull(), F.array(row("removed", null, null))).otherwise(fields)
    return both.select(*USER_KEY, F.explode(found).alias("d")).select(*USER_KEY, "d.*")


def erased_rows(tables: dict[str, DataFrame], removals: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """For each table with user data, the rows that stay and those that the removals erase.

    ``tables`` has ``purchaselog``, ``purchase_updates`` and ``customerlog``.  A stored row goes with any removal, a
    change where a removal came no earlier, and a customer row unless the user changed after the last removal.
    """
    gone = removals.groupBy(*USER_KEY).agg(F.max("removed_at").alias("gone_at"))
    changes = tables["purchase_updates"]
    last = changes.join(gone, USER_KEY, "left_semi").groupBy(*USER_KEY).agg(F.max("changed_at").alias("back_at"))
    for_good = gone.join(last, USER_KEY, "left").where("back_at is null or back_at <= gone_at").select(*USER_KEY)
    late = gone.alias("g")
    same = [F.col(f"t.{c}") == F.col(f"g.{c}") for c in USER_KEY]
    rule = {
        "purchaselog": lambda t, how: t.join(gone, USER_KEY, how), "customerlog": lambda t, how: t.join(for_good, USER_KEY, how),
        "purchase_updates": lambda t, how: t.alias("t").join(late, [*same, F.col("t.changed_at") <= F.col("g.gone_at")], how),
    }
    return {name: tuple(rule[name](table, how).select(*table.columns) for how in ("left_anti", "left_semi")) for name, table in tables.items()}
