"""Declared schemas of the three student tables.

Reading with a declared schema avoids an inference scan and pins the types
that every report and model relies on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 columns of an enrolment record, in table order, with their types.
ENROLMENT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("student_id", T.LongType()),
    ("submitted_at", T.TimestampType()),
    ("cohort_year", T.IntegerType()),
    ("marital_status", T.IntegerType()),
    ("application_mode", T.IntegerType()),
    ("application_order", T.IntegerType()),
    ("course", T.IntegerType()),
    ("daytime_attendance", T.IntegerType()),
    ("previous_qualification", T.IntegerType()),
    ("previous_grade", T.DoubleType()),
    ("nationality", T.IntegerType()),
    ("mother_qualification", T.IntegerType()),
    ("father_qualification", T.IntegerType()),
    ("mother_occupation", T.IntegerType()),
    ("father_occupation", T.IntegerType()),
    ("admission_grade", T.DoubleType()),
    ("displaced", T.IntegerType()),
    ("special_needs", T.IntegerType()),
    ("debtor", T.IntegerType()),
    ("fees_up_to_date", T.IntegerType()),
    ("gender", T.IntegerType()),
    ("scholarship", T.IntegerType()),
    ("age", T.IntegerType()),
    ("international", T.IntegerType()),
    ("sem1_credited", T.IntegerType()),
    ("sem1_enrolled", T.IntegerType()),
    ("sem1_evaluations", T.IntegerType()),
    ("sem1_approved", T.IntegerType()),
    ("sem1_grade", T.DoubleType()),
    ("sem1_without_evaluations", T.IntegerType()),
    ("sem2_credited", T.IntegerType()),
    ("sem2_enrolled", T.IntegerType()),
    ("sem2_evaluations", T.IntegerType()),
    ("sem2_approved", T.IntegerType()),
    ("sem2_grade", T.DoubleType()),
    ("sem2_without_evaluations", T.IntegerType()),
    ("unemployment_rate", T.DoubleType()),
    ("inflation_rate", T.DoubleType()),
    ("gdp", T.DoubleType()),
    ("target", T.StringType()),
]

ENROLMENT_NAMES = [name for name, _ in ENROLMENT_COLUMNS]

ENROLMENTS_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in ENROLMENT_COLUMNS]
)

# A current student carries the same profile from cohort_year to gdp, a
# snapshot time instead of a submission time, and no outcome.
CURRENT_STUDENTS_SCHEMA = T.StructType(
    [T.StructField("student_id", T.LongType(), True), T.StructField("snapshot_at", T.TimestampType(), True)]
    + [T.StructField(name, dtype, True) for name, dtype in ENROLMENT_COLUMNS[2:-1]]
)

ENROLMENT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The header line of a delivered intake file: the 40 field names in the order
# of ENROLMENT_COLUMNS, separated by semicolons.
INTAKE_HEADER = (
    "Student id;Submitted at;Cohort year;Marital status;Application mode;Application order;"
    "Course;Attendance (daytime);Previous qualification;Previous qualification (grade);"
    "Nationality;Mother qualification;Father qualification;Mother occupation;Father occupation;"
    "Admission grade;Displaced;Special needs;Debtor;Fees up to date;Gender;Scholarship;"
    "Age at enrollment;International;Units credited 1st sem;Units enrolled 1st sem;"
    "Units evaluated 1st sem;Units approved 1st sem;Curricular units 1st sem (grade);"
    "Units without evaluation 1st sem;Units credited 2nd sem;Units enrolled 2nd sem;"
    "Units evaluated 2nd sem;Units approved 2nd sem;Curricular units 2nd sem (grade);"
    "Units without evaluation 2nd sem;Unemployment rate;Inflation rate;GDP;Target"
)
