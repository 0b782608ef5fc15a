"""Compare frequent code sets, code families and site name clusters with brute-force results."""

from labqc import schemas
from labqc.plans.analysis.code_sets import (
    code_families,
    frequent_code_sets,
    mine_code_sets,
)
from labqc.plans.analysis.site_names import cluster_site_names, site_name_clusters
from tests import brute_force
from tests.support import assert_same_rows, make_dataframe, read_rows


def test_frequent_code_sets_match_brute_force(spark, data_dir):
    expected = brute_force.frequent_itemsets(read_rows(data_dir, schemas.SAMPLE_FEED))
    assert_same_rows(frequent_code_sets(spark, data_dir), expected)


def test_itemset_exactly_at_min_support_is_frequent(spark):
    code_lists = ["A,B"] * 7 + ["C"] * 6 + [f"rare {n}" for n in range(3487)]
    samples_df = make_dataframe(
        spark, schemas.SAMPLE_FEED, [{"error_code_list": text} for text in code_lists]
    )
    itemsets_df = mine_code_sets(samples_df).select("code_set", "tests", "is_maximal")
    assert_same_rows(itemsets_df, [("A", 7, False), ("B", 7, False), ("A,B", 7, True)])


def test_code_families_match_brute_force(spark, data_dir):
    expected = brute_force.code_families(read_rows(data_dir, schemas.SAMPLE_FEED))
    assert_same_rows(code_families(spark, data_dir), expected)


def test_site_clusters_match_brute_force(spark, data_dir):
    tables = (schemas.SITES, schemas.INSTRUMENTS, schemas.PLATE_FEED)
    expected = brute_force.site_clusters(
        *(read_rows(data_dir, table) for table in tables)
    )
    assert_same_rows(site_name_clusters(spark, data_dir), expected)


def test_site_names_cluster_transitively_and_blank_names_stay_separate(spark):
    long_name = "Regional Laboratory " * 500
    cases = {
        1: ("Nörth Lab", 1),
        2: ("north-lab 12", 1),
        3: ("NORTH LAB", 1),
        4: ("northlab12345", 4),
        5: ("--", 5),
        6: ("?", 6),
        7: (None, 7),
        8: ("X", 8),
        9: (long_name, 9),
        10: (f"a{long_name}z", 9),
        11: (long_name.replace("Regional", "Regionel", 3), 11),
    }
    rows = [
        {"supplier_site_id": key, "supplier_site_name": name}
        for key, (name, _) in cases.items()
    ]
    clusters_df = cluster_site_names(make_dataframe(spark, schemas.SITES, rows))
    assert_same_rows(clusters_df, [(key, *entry) for key, entry in cases.items()])
