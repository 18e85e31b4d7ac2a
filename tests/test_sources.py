"""Sources: numbered lines across many file splits, and names of landed files."""

import os
import tempfile

from saleslake.sources.files import scan_landing
from saleslake.sources.lines import read_numbered_lines


def test_line_numbers_survive_many_splits(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(f"{root}/d1")
    os.makedirs(f"{root}/d2")
    for folder, n in (("d1", 3000), ("d2", 1700)):
        with open(f"{root}/{folder}/lines.json", "w") as f:
            for i in range(1, n + 1):
                f.write(f'{{"folder": "{folder}", "line": {i}}}\n')
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_numbered_lines(spark, f"{root}/*/*.json")
        assert df.rdd.getNumPartitions() > 10
        rows = df.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    import json

    assert len(rows) == 4700
    for r in rows:
        obj = json.loads(r["value"])
        assert (r["src_dir"], r["src_file"], r["line_no"]) == (obj["folder"], "lines.json", obj["line"])


def test_folder_and_file_names_as_on_disk(spark, tmp_path):
    (tmp_path / "day 1+2").mkdir()
    (tmp_path / "day 1+2" / "a b%.csv").write_text("CustomerId,PurchaseDate,Product,Price\n1,2022-09-01,TV,5\n")
    row = scan_landing(spark, str(tmp_path)).first()
    assert (row.src_dir, row.src_file) == ("day 1+2", "a b%.csv")
