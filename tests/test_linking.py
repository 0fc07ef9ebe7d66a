"""Name linking between menus and businesses, on rows built here."""
from larder.operators import linking


def test_resolution_handles_case_spacing_brackets_accents_and_typos(spark):
    # Made-up venue names with the kinds of noise seen in menu places.
    menus = spark.createDataFrame([
        (1, "The Oyster Bar"), (2, "[THE OYSTER BAR]"), (3, "Café  Brûlée"), (4, "Lindenstrasse Grill"),
        (5, "Harbourview Tavern"), (6, "Inn"), (7, None), (8, "Inx"),
    ], "menu_id long, place string")
    businesses = spark.createDataFrame([
        ("a", "the oyster bar"), ("b", "Cafe Brulee"), ("c", "Lindenstraße Grill"),
        ("d", "Harborview Tavern"), ("e", "Inn"), ("f", None),
    ], "business_id string, newname string")
    got = {(r.menu_id, r.business_id): r.method for r in linking.resolve_names(menus, businesses).collect()}
    assert got == {
        (1, "a"): "case", (2, "a"): "normalized", (3, "b"): "normalized", (4, "c"): "case",
        (5, "d"): "one_edit", (6, "e"): "case",
    }


def test_a_closer_name_elsewhere_hides_no_link(spark):
    # Made-up names: one with an exact match and a near one, one without letters, accents of both Unicode forms.
    menus = spark.createDataFrame([(1, "Harborview Tavern"), (2, "$$$"), (3, "Cafe Ko\u030bleves"), (4, "???")],
                                  "menu_id long, place string")
    businesses = spark.createDataFrame([("a", "Harborview Tavern"), ("b", "Harbourview Tavern"), ("c", "$$$"),
                                        ("d", "CAFÉ KŐLEVES")], "business_id string, newname string")
    got = {(r.menu_id, r.business_id): r.method for r in linking.resolve_names(menus, businesses).collect()}
    assert got == {(1, "a"): "case", (1, "b"): "one_edit", (2, "c"): "case", (3, "d"): "normalized"}
