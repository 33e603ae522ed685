import collections
import gzip
import os
from tessera.sources import stage


def write_stage(rows, folder, compress):
    """Write staged lines back to files, each line ending in a newline."""
    files = collections.defaultdict(list)
    for name, no, line in sorted(rows, key=lambda r: (r[0], r[1])):
        files[name].append(line)
    for name, lines in files.items():
        path = os.path.join(folder, name if compress else name.removesuffix(".gz"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        text = "".join(line + "\n" for line in lines)
        if compress and name.endswith(".gz"):
            with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
                f.write(text)
        else:
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(text)


def test_lines_are_numbered_across_pieces(spark, tmp_path):
    """Made-up files, read in pieces of a few bytes; names hold what URIs escape."""
    texts = {"deep/er/a +b%20é.csv": [f"{n} " + "x" * (n * 7 % 50) for n in range(400)], "b.csv": ["", "", "\r", "last"],
             "c.csv.gz": [str(n) for n in range(50)], "skipped.txt": ["no"]}
    rows = [(name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1)]
    write_stage(rows, str(tmp_path), compress=True)
    (tmp_path / "no-newline.csv").write_text("one\ntwo")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    try:
        got = stage.read_stage_lines(spark, str(tmp_path), ".*csv.*")
        found = sorted((r.file_name, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found == sorted([r for r in rows if "csv" in r[0]] + [("no-newline.csv", 1, "one"), ("no-newline.csv", 2, "two")])
