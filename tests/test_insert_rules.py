"""Rules that act on inserted rows act once, whatever is delivered again."""

from __future__ import annotations

from hubflow.operators.store import TableStore
from hubflow.plans import catalog


def test_the_first_root_account_promotes_all(spark, scratch_dir):
    schema = "user_id long, username string, role_mask string"
    store = TableStore(spark, f"{scratch_dir}/store")
    store.commit({"hub_users": spark.createDataFrame([(1, "root", None), (2, "ann", "personal_user")], schema)})
    batches = [[(3, "rooty", None, 1)], [(4, "root", "personal_user", 1), (5, "root", None, 2), (6, "bob", None, 3)], [(7, "root", None, 1)]]
    roles = lambda: {r["user_id"]: r["role_mask"] for r in store.read("hub_users").collect()}
    insert = lambda number: catalog.insert_accounts(store, spark.createDataFrame(batches[number], f"{schema}, seq long"), number)
    assert [tuple(r) for r in insert(0).collect()] == [(3, "rooty", None)] and roles()[1] is None
    insert(1)
    expected = {1: "admin", 2: "personal_user", 3: None, 4: "admin", 5: None, 6: None}
    assert roles() == expected
    version = store.version()
    assert {r["user_id"]: r["role_mask"] for r in insert(1).collect()} == {4: "admin", 5: None, 6: None} and store.version() == version
    insert(2)
    assert roles() == {**expected, 7: None}
