"""Explicit schemas for the input tables. Collision keys are strings, even when they look numeric."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "collision_index"

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


COLLISIONS = build_schema(
    collision_index=TEXT,
    collision_year=INT,
    collision_ref_no=TEXT,
    location_easting_osgr=DOUBLE,
    location_northing_osgr=DOUBLE,
    longitude=DOUBLE,
    latitude=DOUBLE,
    police_force=LONG,
    collision_severity=INT,
    number_of_vehicles=INT,
    number_of_casualties=INT,
    date=TEXT,
    day_of_week=INT,
    time=TEXT,
    local_authority_district=INT,
    local_authority_ons_district=TEXT,
    local_authority_highway=TEXT,
    local_authority_highway_current=TEXT,
    first_road_class=INT,
    first_road_number=INT,
    road_type=INT,
    speed_limit=INT,
    junction_detail_historic=INT,
    junction_detail=INT,
    junction_control=INT,
    second_road_class=INT,
    second_road_number=INT,
    pedestrian_crossing_human_control_historic=INT,
    pedestrian_crossing_physical_facilities_historic=INT,
    pedestrian_crossing=INT,
    light_conditions=INT,
    weather_conditions=INT,
    road_surface_conditions=INT,
    special_conditions_at_site=INT,
    carriageway_hazards_historic=INT,
    carriageway_hazards=INT,
    urban_or_rural_area=INT,
    did_police_officer_attend_scene_of_accident=INT,
    trunk_road_flag=INT,
    lsoa_of_accident_location=TEXT,
    enhanced_severity_collision=DOUBLE,
    collision_injury_based=DOUBLE,
    collision_adjusted_severity_serious=DOUBLE,
    collision_adjusted_severity_slight=DOUBLE,
)

VEHICLES = build_schema(
    collision_index=TEXT,
    vehicle_reference=LONG,
    vehicle_type=INT,
    vehicle_manoeuvre=INT,
    skidding_and_overturning=INT,
    sex_of_driver=INT,
    age_of_driver=INT,
    engine_capacity_cc=INT,
    propulsion_code=INT,
    age_of_vehicle=INT,
    generic_make_model=TEXT,
    escooter_flag=INT,
)

CASUALTIES = build_schema(
    collision_index=TEXT,
    vehicle_reference=LONG,
    casualty_reference=LONG,
    casualty_class=INT,
    sex_of_casualty=INT,
    age_of_casualty=INT,
    casualty_severity=INT,
    casualty_type=INT,
    enhanced_casualty_severity=INT,
)

CODE_LABELS = build_schema(field_name=TEXT, code=INT, label=TEXT)

COLLISION_UPDATES = StructType(
    [*build_schema(update_id=LONG, amended_at=TIMESTAMP_NTZ), *COLLISIONS]
)

DELIVERY_LINES = build_schema(
    delivery_id=LONG,
    record_kind=TEXT,
    line_no=LONG,
    delivered_at=TIMESTAMP_NTZ,
    line_text=TEXT,
)

SCORING_REQUESTS = build_schema(
    request_id=LONG, received_at=TIMESTAMP_NTZ, route=TEXT, body=TEXT
)

# Collision attributes shared by scoring requests and planning scenarios.
SITUATION = build_schema(
    speed_limit=INT,
    number_of_vehicles=INT,
    number_of_casualties=INT,
    road_type=INT,
    light_conditions=INT,
    weather_conditions=INT,
    road_surface_conditions=INT,
    urban_or_rural_area=INT,
    day_of_week=INT,
    hour=INT,
    first_road_class=INT,
)

REQUEST = StructType(
    [
        *SITUATION,
        *build_schema(
            junction_detail=INT, latitude=DOUBLE, longitude=DOUBLE, police_force=LONG
        ),
    ]
)

SCENARIOS = StructType(
    [
        *build_schema(scenario_id=LONG, baseline_id=LONG, title=TEXT),
        *SITUATION,
        *build_schema(
            driver_age=INT,
            casualty_age=INT,
            engine_cc=INT,
            vehicle_age=INT,
            police_attended=INT,
            has_motorcycle=BOOLEAN,
            has_hgv=BOOLEAN,
            has_pedestrian=BOOLEAN,
        ),
    ]
)

PREDICTION_LOG = build_schema(
    entry_id=LONG,
    logged_at=TIMESTAMP_NTZ,
    model_name=TEXT,
    prediction=INT,
    actual=INT,
    probabilities=build_schema(fatal=DOUBLE, serious=DOUBLE, slight=DOUBLE),
    features=StructType([*REQUEST, *build_schema(note=TEXT, tags=ArrayType(TEXT))]),
)

RUN_METRICS = build_schema(
    accuracy=DOUBLE,
    f1_weighted=DOUBLE,
    f1_macro=DOUBLE,
    precision_weighted=DOUBLE,
    recall_weighted=DOUBLE,
    roc_auc_ovr=DOUBLE,
)

MODEL_RUNS = build_schema(
    run_id=TEXT,
    experiment=TEXT,
    run_name=TEXT,
    started_at=TIMESTAMP_NTZ,
    params=ArrayType(build_schema(name=TEXT, text=TEXT)),
    metrics=RUN_METRICS,
)

TABLE_SCHEMAS = {
    "collisions": COLLISIONS,
    "vehicles": VEHICLES,
    "casualties": CASUALTIES,
    "code_labels": CODE_LABELS,
    "collision_updates": COLLISION_UPDATES,
    "delivery_lines": DELIVERY_LINES,
    "scoring_requests": SCORING_REQUESTS,
    "scenarios": SCENARIOS,
    "prediction_log": PREDICTION_LOG,
    "model_runs": MODEL_RUNS,
}
