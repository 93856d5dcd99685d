"""Target lists in text files: any column order, awkward cells, files without ids."""

from __future__ import annotations

from cohortcast.sources.plain_lists import read_plain_lists


def test_ids_are_found_in_every_file(spark, tmp_path):
    files = {"a.csv": 'REMARK,exid \n"one, ""two""\nthree",010000000137\nx,"9007199254740993"\n,n/a\n',
             "b.csv": "ExId,LANG,REMARK\n12.0,fr,\n1e30,nl,x\n", "c 1.csv": "LANG,REMARK\nfr,5\n", "d 2.csv": 'A,B,"EXID"\n1,2,"7\n"\n'}
    for folder in ("bru", "wal"):
        (tmp_path / folder).mkdir()
    for name, text in files.items():
        (tmp_path / "wal" / name).write_text(text)
    ids, unusable = read_plain_lists(spark, str(tmp_path), ["bru", "wal"])
    found = sorted((r.pop_file, r.member_id or "") for r in ids.collect())
    assert found == [("a.csv", ""), ("a.csv", "10000000137"), ("a.csv", "9007199254740993"), ("b.csv", ""), ("b.csv", "12"), ("d 2.csv", "7")]
    assert [path.rsplit("/", 1)[1] for path in unusable] == ["c 1.csv"]
