"""Test landing decisions against hand-computed results, and live runs using a local folder as the publisher."""

import os
from datetime import datetime
from pathlib import Path

import pytest

from firmlake.plans import landing
from firmlake.plans.landing import layout
from firmlake.plans.landing.fetch import DownloadError, land_release
from firmlake.plans.landing.inventory import scan_landing_area
from firmlake.sources.listing import list_tree
from firmlake.sources.web import download
from tests.support.compare import collect_sorted_rows
from tests.support.odd_lake import DIMENSIONS, page

GO = '{"continue": "1"}'
NO_GO = '{"continue": "0"}'


def make_listing_entry(
    run_id: int,
    folder: str,
    modified_at: datetime,
    file_name: str | None = None,
    size: int = 1,
) -> dict:
    entry = {
        "run_id": run_id,
        "dir_path": f"/lake//RAW/{folder}/",
        "file_name": file_name,
    }
    return entry | {"size_bytes": size, "modified_at": modified_at}


def test_freshness_compares_dates_not_strings(spark, make_lake):
    lake = make_lake(
        landing_runs=[
            {"run_id": 1, "html": page("05/01/2024")},
            {"run_id": 2, "html": page("31/01/2023")},
        ],
        landing_files=[
            make_listing_entry(1, "Socios", datetime(2023, 12, 20)),
            make_listing_entry(2, "Socios", datetime(2024, 2, 1)),
        ],
    )
    freshness_rows = collect_sorted_rows(
        landing.folder_freshness(spark, lake), "run_id", "stale", "stale_string"
    )
    assert freshness_rows == [(1, True, False), (2, False, True)]
    assert collect_sorted_rows(
        landing.landing_gate(spark, lake), "run_id", "message"
    ) == [(1, GO), (2, NO_GO)]


def test_file_selector_matches_by_substring(spark, make_lake):
    theme_files = ["REG_ESTAB_0", "REG_SOCIOS_0", "REG_SOCIOS_1"]
    all_files = [
        "DIM_REG_PAIS",
        "DIM_REG_QUALI_SOCIOS",
        "DIM_REG_SIMPLES_NACIONAL",
        *theme_files,
    ]
    selections = {
        "*": all_files,
        "socios,": all_files,
        "socios, pais": [
            "DIM_REG_PAIS",
            "DIM_REG_QUALI_SOCIOS",
            "REG_SOCIOS_0",
            "REG_SOCIOS_1",
        ],
        "estab,ESTAB": ["REG_ESTAB_0"],
        "Estabelecimentos": [],
        "Dimensoes": [],
        None: [],
    }
    html = page(
        "05/01/2024",
        "b.SOCIO.zip",
        "ESTABE.zip",
        "a.SOCIO.zip",
        "PAISCSV.zip",
        "EMPRE.zip",
    )
    folders = ["Estabelecimento", "Socios", "Dimensoes"]
    lake = make_lake(
        dim_map=DIMENSIONS,
        landing_runs=[
            {"run_id": run_id, "arquivo": selector, "html": html}
            for run_id, selector in enumerate(selections)
        ],
        landing_files=[
            make_listing_entry(run_id, name, datetime(2024, 1, 4))
            for run_id in range(len(selections))
            for name in folders
        ],
    )
    plan_df = landing.landing_download_plan(spark, lake)
    expected = [
        (run_id, f"{name}.zip")
        for run_id, names in enumerate(selections.values())
        for name in names
    ]
    assert collect_sorted_rows(plan_df, "run_id", "file_name") == expected
    assert collect_sorted_rows(
        plan_df.where("run_id = 2"), "target", "href", "status"
    ) == [
        ("RAW/Dimensoes/DIM_REG_PAIS.zip", "PAISCSV.zip", "ready"),
        ("RAW/Dimensoes/DIM_REG_QUALI_SOCIOS.zip", None, "missing_link"),
        ("RAW/Socios/REG_SOCIOS_0.zip", "b.SOCIO.zip", "ready"),
        ("RAW/Socios/REG_SOCIOS_1.zip", "a.SOCIO.zip", "ready"),
    ]


def test_interrupted_download_resumes_even_if_folder_is_fresh(spark, make_lake):
    stale_time = datetime(2023, 12, 5)
    fresh_time = datetime(2024, 1, 5)
    existing_files = [(fresh_time, 9), (fresh_time, 0), (stale_time, 9)]
    lake = make_lake(
        landing_runs=[
            {
                "run_id": 1,
                "arquivo": "*",
                "html": page("05/01/2024", *["SOCIO.zip"] * 4),
            }
        ],
        landing_files=[
            make_listing_entry(1, "Socios", mtime, f"REG_SOCIOS_{n}.zip", size)
            for n, (mtime, size) in enumerate(existing_files)
        ],
    )
    assert collect_sorted_rows(landing.landing_download_plan(spark, lake)) == []
    assert collect_sorted_rows(
        landing.landing_resume_plan(spark, lake), "file_name", "reason"
    ) == [
        ("REG_SOCIOS_1.zip", "empty"),
        ("REG_SOCIOS_2.zip", "outdated"),
        ("REG_SOCIOS_3.zip", "missing"),
    ]


@pytest.fixture
def area(tmp_path) -> Path:
    """Create a landing area with two stale folders whose modification time is the Unix epoch."""
    for name in ("Socios", "Dimensoes"):
        (tmp_path / "area" / "RAW" / name).mkdir(parents=True)
        os.utime(tmp_path / "area" / "RAW" / name, (0, 0))
    return tmp_path / "area"


def publish_release(folder: Path, links: list[str], files: dict[str, bytes]) -> str:
    (folder / "index.html").write_text(page("05/01/2024", *links), encoding="utf-8")
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return (folder / "index.html").as_uri()


def read_landed_files(landing_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in landing_dir.rglob("*")
        if path.is_file()
    }


def test_release_is_downloaded_only_once(spark, make_lake, area, tmp_path):
    files = {
        "SOCIO.zip": b"partners",
        "PAISCSV.zip": b"",
        "EMPRE.zip": b"no folder is waiting for this",
    }
    url = publish_release(tmp_path, list(files), files)
    lake = make_lake(dim_map=DIMENSIONS[:2])
    assert land_release(spark, lake, url, str(area), f"{tmp_path}/out") == GO
    assert read_landed_files(area) == {
        "REG_SOCIOS_0.zip": b"partners",
        "DIM_REG_PAIS.zip": b"",
    }
    log_df = spark.read.parquet(f"{tmp_path}/out/landing/download_log")
    assert collect_sorted_rows(log_df, "status", "size_bytes") == [
        ("missing_link", None),
        ("ready", 0),
        ("ready", 8),
    ]
    inventory_df = scan_landing_area(spark, str(area)).drop("modified_at")
    assert collect_sorted_rows(inventory_df) == [
        ("Dimensoes", 1, 1, 0, 0),
        ("Socios", 1, 0, 8, 8),
    ]
    assert land_release(spark, lake, url, str(area)) == NO_GO


def test_live_run_does_not_require_dimension_map(spark, area, tmp_path):
    url = publish_release(tmp_path, ["NATJUCSV.zip"], {"NATJUCSV.zip": b"legal forms"})
    assert land_release(spark, f"{tmp_path}/no lake", url, str(area)) == GO
    assert read_landed_files(area) == {"DIM_REG_NATU_JUR.zip": b"legal forms"}


@pytest.mark.parametrize(
    "job", [landing.landing_download_plan, landing.selection_token_audit]
)
def test_result_is_unchanged_when_dimension_map_exceeds_size_limit(
    spark, odd_lake, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, odd_lake))
    monkeypatch.setattr(layout, "DIMENSION_MAP_LIMIT_BYTES", 0)
    assert collect_sorted_rows(job(spark, odd_lake)) == expected


def test_single_folder_listing_is_distributed_across_all_tasks(spark, tmp_path):
    for size in range(400):
        (tmp_path / f"{size}.zip").write_bytes(bytes(size))
    listing_df = list_tree(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df, "size_bytes", "file_name") == [
        (size, f"{size}.zip") for size in range(400)
    ]
    assert len(listing_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_download_failure_is_isolated_and_run_succeeds_only_after_resume(
    spark, make_lake, area, tmp_path
):
    (area / "RAW" / "Socios" / "REG_SOCIOS_0.zip").write_bytes(b"last month")
    os.utime(area / "RAW" / "Socios" / "REG_SOCIOS_0.zip", (0, 0))
    url = publish_release(
        tmp_path, ["gone.SOCIO.zip", "SOCIO.zip"], {"SOCIO.zip": b"partners"}
    )
    with pytest.raises(DownloadError, match="1 files"):
        land_release(spark, make_lake(), url, str(area), force=True)
    assert read_landed_files(area) == {
        "REG_SOCIOS_0.zip": b"last month",
        "REG_SOCIOS_1.zip": b"partners",
    }

    publish_release(
        tmp_path,
        ["gone.SOCIO.zip", "SOCIO.zip"],
        {"gone.SOCIO.zip": b"back", "SOCIO.zip": b"not needed"},
    )
    assert land_release(spark, make_lake(), url, str(area), resume=True) == GO
    assert read_landed_files(area) == {
        "REG_SOCIOS_0.zip": b"back",
        "REG_SOCIOS_1.zip": b"partners",
    }


def test_download_rejects_web_links_to_executor_local_files(spark, area):
    files_df = spark.createDataFrame(
        [(Path(__file__).as_uri(), "RAW/Socios/a.zip")], "href string, target string"
    )
    [result] = download(
        files_df, "https://publisher.example/", str(area), connections=1
    ).collect()
    assert "refusing to follow" in result.error
    assert read_landed_files(area) == {}
