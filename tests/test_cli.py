"""The command-line run over CSV files."""

import pytest

from reelscope.__main__ import main
from tests.test_csv import MOVIE_LINES, RATING_LINES, write_file


def test_the_run_writes_report_text_and_tables(spark, tmp_path, capsys):
    write_file(tmp_path / "m", "movies.csv", MOVIE_LINES)
    write_file(tmp_path / "r", "ratings.csv", RATING_LINES)
    out = tmp_path / "out"
    main(["--movies", str(tmp_path / "m"), "--ratings", str(tmp_path / "r"),
          "--output", str(out), "--metrics", "6, 2", "--show"])
    printed = capsys.readouterr().out.splitlines()
    assert "Genres combinations" in printed and "Most rated films" in printed
    report = "".join(p.read_text() for p in sorted((out / "report").glob("part-*"))).splitlines()
    assert report == [line for line in printed if line and line not in
                      ("Genres combinations", "Most rated films")]
    assert (out / "results" / "metric_6").is_dir() and (out / "lines").is_dir()


def test_an_unknown_id_stops_the_run_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="7"):
        main(["--movies", str(tmp_path / "none"), "--ratings", str(tmp_path / "none"),
              "--output", str(tmp_path / "out"), "--metrics", "1,7"])
    assert not (tmp_path / "out").exists()
