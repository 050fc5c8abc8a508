"""Row rules of the blog, stock room and shop tables on small rows made up for the tests."""

from datetime import datetime

from tallyhouse.operators import blog, inventory, shop

NOON = datetime(2026, 3, 1, 12)
EARLIER, LATER = datetime(2026, 2, 1), datetime(2026, 4, 1)


def test_publish_stamp_sets_due_posts_once(spark):
    rows = [
        (1, "published", None, None),
        (2, "published", EARLIER, None),
        (3, "published", LATER, None),
        (4, "draft", None, None),
        (5, "published", None, EARLIER),
        (6, None, None, None),
    ]
    posts = spark.createDataFrame(rows, "id long, status string, scheduled_for timestamp_ntz, published_at timestamp_ntz")
    got = {r.id: r.published_at for r in blog.publish_stamp(posts, NOON).collect()}
    assert got == {1: NOON, 2: NOON, 3: None, 4: None, 5: EARLIER, 6: None}


def test_soft_delete_flags_only_listed_posts(spark):
    posts = spark.createDataFrame([(1, False), (2, None), (3, None), (4, True)], "id long, is_deleted boolean")
    keys = spark.createDataFrame([(2,), (2,), (9,)], "id long")
    assert sorted(tuple(r) for r in blog.soft_delete(posts, keys).collect()) == [(1, False), (2, True), (3, None), (4, True)]


def test_categories_are_reused_or_created(spark):
    posts = spark.createDataFrame([(1, " Garden "), (2, "garden"), (3, "Tools"), (4, "  "), (5, None), (6, "Garden")], "id long, category_name string")
    existing = spark.createDataFrame([(7, "Tools")], "category_id long, name string")
    table, links = blog.categories_from_posts(posts, existing)
    assert {r.name: r.category_id for r in table.collect()} == {"Tools": 7, "Garden": 8, "garden": 9}
    assert {r.post_id: r.category_id for r in links.collect()} == {1: 8, 2: 9, 3: 7, 4: None, 5: None, 6: 8}


def test_tags_of_edited_posts_are_replaced(spark):
    edited = spark.createDataFrame([(1, "soil, seeds ,,soil"), (2, "")], "id long, tag_text string")
    tags = spark.createDataFrame([(4, "soil"), (5, "frost")], "tag_id long, tag_name string")
    bridge = spark.createDataFrame([(1, 5), (2, 4), (3, 5)], "post_id long, tag_id long")
    next_tags, links = blog.replace_tags(edited, tags, bridge)
    assert {r.tag_name: r.tag_id for r in next_tags.collect()} == {"soil": 4, "frost": 5, "seeds": 6}
    assert sorted(tuple(r) for r in links.collect()) == [(1, 4), (1, 6), (3, 5)]


def test_declared_defaults_replace_nulls(spark):
    schema = "id long, author string, status string, is_deleted boolean, views long, created_at timestamp_ntz, updated_at timestamp_ntz"
    posts = spark.createDataFrame([(1, None, None, None, None, None, None), (2, "Ada", "draft", True, 3, EARLIER, LATER)], schema)
    got = {r.id: tuple(r)[1:] for r in blog.load_with_defaults(posts, NOON).collect()}
    assert got == {1: ("Admin", "published", False, 0, NOON, NOON), 2: ("Ada", "draft", True, 3, EARLIER, LATER)}


def test_keyed_delete_keeps_other_rows(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "id long, name string")
    keys = spark.createDataFrame([(2,), (5,), (None,)], "id long")
    assert sorted(r.name for r in inventory.delete_by_key(table, keys).collect()) == ["a", "d"]


def test_products_need_a_sku_and_a_name(spark):
    schema = "id long, sku string, name string, category string, cost_price decimal(18,2), selling_price decimal(18,2)"
    rows = [(1, " a-1 ", "Pot", " ", None, None), (2, "  ", "Pot", "x", None, None), (3, "b", " ", "x", None, None), (4, None, None, None, None, None)]
    got = {r.id: (r.sku, r.category, r.cost_price, r.reject_reason) for r in inventory.validate_products(spark.createDataFrame(rows, schema)).collect()}
    assert got[1] == ("a-1", None, 0, None)
    assert [got[i][3] for i in (2, 3, 4)] == ["sku_required", "name_required", "sku_required"]


def test_unknown_payment_methods_have_no_rule(spark):
    checkouts = spark.createDataFrame([(1, "cod"), (2, "wallet"), (3, None)], "seq long, method string")
    got = {r.seq: (r.known, r.prefix is not None) for r in shop.method_rules(checkouts, shop.payment_rules(spark)).collect()}
    assert got == {1: (True, True), 2: (False, False), 3: (False, False)}
