from stintwise.jobs.linking import build_grid_lookup
from stintwise.operators import sieves
from stintwise.sources import schemas
from tests.helpers import get_physical_plan, collect_row_counts


def test_prefiltering_results_preserves_grid_positions_and_conflicts(
    table, monkeypatch
):
    driver_grids = [(1, 4), (2, 5), (3, 6), (3, 6), (4, 7), (5, 8)]
    source_data = [
        (
            schemas.DRIVERS,
            [
                (1, "Ana", "Vél"),
                (2, "Ana", "Vel"),
                (3, "Bo", "Kar"),
                (4, "Cy", "Tor"),
                (5, None, None),
            ],
        ),
        (schemas.RACES, [(1, 2021, "Eskar Grand Prix", 1)]),
        (
            schemas.RACE_RESULTS,
            [
                {"race_id": 1, "driver_id": driver_id, "grid": grid}
                for driver_id, grid in driver_grids
            ],
        ),
    ]
    sources = {
        table_spec.name: table(table_spec.schema, rows)
        for table_spec, rows in source_data
    }
    drives = [
        (2021, "Eskar GP", name) for name in ("Ana Vel", "Bo Kar", "Bó Kar", None)
    ]
    drives_df = table("season bigint, race_name string, driver_name string", drives)
    expected = {
        (2021, "eskar gp", "Ana Vel", None, 2): 1,
        (2021, "eskar gp", "Bo Kar", 6, 1): 1,
    }
    assert collect_row_counts(build_grid_lookup(sources, drives_df)) == expected

    monkeypatch.setattr(sieves, "_MAX_UNSIEVED_TASKS", 0)
    prefiltered_df = build_grid_lookup(sources, drives_df)
    assert collect_row_counts(prefiltered_df) == expected
    assert "_word" in get_physical_plan(prefiltered_df)
