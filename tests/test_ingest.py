"""Tests for catalogue, snapshot and population ingestion. Payloads, URLs and corrupt files are synthetic."""

import hashlib
import json
from pathlib import Path

import pytest

from kerbline import DEFAULTS
from kerbline.ingest.catalogue import (
    audit_retrievals,
    parse_catalogue_resources,
    get_successful_retrievals,
)
from kerbline.ingest.population import (
    ingest_population,
    read_population,
    find_revised_estimates,
)
from kerbline.ingest.releases import diff_crash_releases
from tests.builders import (
    CONFIG,
    area,
    make_catalogue_response,
    make_catalogue_entries,
    features,
    frame,
    make_release_files,
    response,
    make_valid_tables,
    url,
)
from tests.compare import collect_as_dict, values

FILES = make_release_files(make_valid_tables())


def downloads(spark, *responses, files=FILES):
    return (
        frame(spark, "catalog_responses", responses),
        CONFIG,
        frame(spark, "source_files", files),
    )


def read_landed_files(directory):
    return {
        int(path.stem): path.read_bytes() for path in Path(directory).glob("*.csv/*")
    }


def test_audit_reports_first_failure_per_retrieval(spark):
    broken_entry = {"id": "id-crash_factors", "url": url("crash_factors") + " "}
    inputs = downloads(
        spark,
        response(
            "z early",
            0,
            make_catalogue_response([broken_entry, *make_catalogue_entries()]),
        ),
        response(
            "a late", 1, make_catalogue_response([7, None, *make_catalogue_entries()])
        ),
        response(
            "dead",
            2,
            make_catalogue_response([*make_catalogue_entries(), broken_entry]),
        ),
        response(
            "short",
            3,
            make_catalogue_response([*make_catalogue_entries()[2:], broken_entry]),
        ),
        response(
            "refused",
            4,
            {"success": 1, "result": {"resources": make_catalogue_entries()}},
        ),
        response("page", 5, "<html>closed</html>"),
    )
    assert values(audit_retrievals(parse_catalogue_resources(*inputs))) == [
        ("a late", "good", None, True),
        ("dead", "download_failed", None, False),
        ("page", "unreadable", None, False),
        ("refused", "refused", None, False),
        ("short", "missing_resources", "id-crash_locations,id-road_casualties", False),
        ("z early", "good", None, False),
    ]


def test_local_filename_uses_url_path_extension(spark):
    extensions = {
        "/a.export.CSV?m=b.2#c.d": ".csv",
        "/a.Txt": ".txt",
        "/v1.0/a?f=x.y": ".csv",
    }
    extensions |= {"/.hidden": ".csv", "": ".csv"}
    responses = [
        response(
            path,
            0,
            make_catalogue_response(
                [{"id": "id-crash_factors", "url": f"https://files.example{path}"}]
            ),
        )
        for path in extensions
    ]
    resources_df = parse_catalogue_resources(*downloads(spark, *responses)).dropna(
        subset="url"
    )
    local_files = collect_as_dict(resources_df, "retrieval_id", "local_file")
    assert local_files == {
        path: f"crash_factors{extension}" for path, extension in extensions.items()
    }


def test_population_files_include_configured_years(spark, tmp_path):
    responses_df = frame(
        spark,
        "population_responses",
        [response("one", 0, features([area("Elm", erp_2026=7)]))],
    )
    ingest_population(
        responses_df, str(tmp_path), DEFAULTS.updated({"release_years": {"last": 2026}})
    )
    assert values(
        read_population(spark, str(tmp_path / "one")), "erp_2025", "erp_2026"
    ) == [(1000, 7)]


def test_release_diff_ignores_column_order_and_formatting(spark):
    contents = [
        ("v1", "Crash_Ref_Number,Crash_Year\nsame,2020\nmoved,2020\ngone,2020\n,2020"),
        ("v2", "CrashYear,CrashRefNumber\r\n2020.0, same\r\n2021,moved"),
        ("v2", "Crash Ref Number,Crash Year\nsame,+2020\nmoved,2020\nnew,"),
    ]
    files = [
        {"file_id": -n, "url": url("extract", release), "content": text}
        for n, (release, text) in enumerate(contents)
    ]
    responses = [
        response(
            release,
            day,
            make_catalogue_response(
                [
                    *make_catalogue_entries(),
                    {"id": "id-crash_locations", "url": url("extract", release)},
                ]
            ),
        )
        for day, release in enumerate(["v1", "v2"])
    ]
    inputs = downloads(spark, *responses, files=FILES + files)
    assert values(
        diff_crash_releases(get_successful_retrievals(*inputs), inputs[2])
    ) == [
        ("v2", "v1", "gone", "removed", 1, 0),
        ("v2", "v1", "moved", "changed", 1, 2),
        ("v2", "v1", "new", "added", 0, 1),
    ]


def test_population_files_are_sorted_preserve_text_and_match_manifest(spark, tmp_path):
    areas = [
        area(' Elm, "Upper"\r\n', lga_code_2025="030", erp_2001=1.5),
        area("NA", 0, lga_code_2025="010"),
        area("", lga_code_2025="020", erp_2001="12"),
        area("Abroad", state_code_2021=1),
    ]
    responses = [
        response("full", 0, features(areas)),
        response("empty", 1, features([])),
    ]
    responses.append(response("bad", 2, {"error": 1}))
    assert ingest_population(
        frame(spark, "population_responses", responses), str(tmp_path)
    ) == ["empty", "full"]

    rows = read_population(spark, str(tmp_path / "full")).collect()
    assert [row[:3] for row in rows] == [
        ("010", "NA", 0),
        ("020", None, None),
        ("030", ' Elm, "Upper"\r\n', None),
    ]
    for retrieval_id, row_count in ("full", 3), ("empty", 0):
        manifest = json.loads(
            (tmp_path / retrieval_id / "population_manifest.json").read_text()
        )
        content = (tmp_path / retrieval_id / manifest["local_file"]).read_bytes()
        assert content.startswith(b"lga_code_2025,lga_name_2025,erp_2001,")
        assert (manifest["rows"], manifest["bytes"]) == (row_count, len(content))
        assert manifest["sha256"] == hashlib.sha256(content).hexdigest()


def test_revised_estimates_exclude_areas_missing_from_previous_response(spark):
    snapshots = [{"a": 1, "b": 1}, {"a": None}, {}, {"a": None, "b": 2}]
    responses = [
        response(
            str(day),
            day,
            features(
                [
                    {"lga_code_2025": code, "erp_2010": erp}
                    for code, erp in snapshot.items()
                ]
            ),
        )
        for day, snapshot in enumerate(snapshots)
    ]
    assert values(
        find_revised_estimates(frame(spark, "population_responses", responses))
    ) == [("1", "0", "a", 2010, 1, None)]
