"""Raw text input, written here as small files."""

from recspark.plans.imports import import_rating_files, import_untimed_watch
from recspark.sources.schemas import TITLES
from recspark.sources.tables import read_delimited


def test_delimited_lines_are_typed_and_malformed_ones_set_aside(spark, tmp_path):
    # made-up lines: accents, an empty field, a field too few, a text instead of a number
    lines = ["1::Caf\u00e9 (2001)::Drama|War", "2:: Up ::", "3::No genre", "x::Odd id::Drama", '5::"Quoted\\ "::Noir']
    (tmp_path / "items").write_bytes("\n".join(lines).encode("latin-1"))
    got = sorted(map(tuple, read_delimited(spark, str(tmp_path / "items"), TITLES).collect()))
    assert got == [(1, 1, "Caf\u00e9 (2001)", "Drama|War", None), (2, 2, " Up ", None, None),
                   (3, None, None, None, "3::No genre"), (4, None, None, None, "x::Odd id::Drama"),
                   (5, 5, '"Quoted\\ "', "Noir", None)]


def test_rating_files(spark, tmp_path):
    # made-up lines
    (tmp_path / "ratings").write_text("1::7::4.0::100\n1::8::NaN::\n1::8::4.0\n")
    (tmp_path / "users").write_text("1::F::25::3::01234\n")
    (tmp_path / "items").write_text("7::Seven (1995)::Crime\n")
    got = {(r.file, r.line_no): r for r in import_rating_files(spark, str(tmp_path)).collect()}
    assert sorted(got) == [("items", 1), ("ratings", 1), ("ratings", 2), ("users", 1)]
    assert got["ratings", 2].rating is None and got["ratings", 2].rated_at is None
    assert got["users", 1].zip_code == "01234" and got["items", 1].title == "Seven (1995)"


def test_watch_csv_columns_are_found_by_name(spark, tmp_path):
    # made-up log: 10 users watch the same 10 items; user 1 plays item 1 twice
    rows = [(r, 0.01 * r, i, u) for r, (u, i) in enumerate((u, i) for u in range(10) for i in range(10))]
    rows.append((100, 9.0, 1, 1))
    (tmp_path / "log.csv").write_text("row_no,watch_ratio,video_id,user_id,play_duration,video_duration\n" + "".join(
        f"{r},{w},{i},{u},5,\n" for r, w, i, u in rows))
    got = {(r.user_id, r.item_id): r for r in import_untimed_watch(spark, str(tmp_path / "log.csv")).collect()}
    assert len(got) == 100 and sorted(r.timestamp_unix for r in got.values()) == list(range(100))
    assert got[1, 1].row_no == 100 and got[1, 1].watch_ratio == 5.0 and got[1, 1].timestamp_unix == 0
