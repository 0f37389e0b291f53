"""Test environment with a raw zone, clean zone and warehouse. All records are synthetic."""

from datetime import datetime

from claimflow.plans import cleaning, daily
from claimflow.warehouse import Warehouse

MONDAY = datetime(2025, 11, 3, 6)
TUESDAY = datetime(2025, 11, 4, 6)

HEADERS = {
    "claims": "claim_id,member_id,provider_id,diagnosis,claim_date,amount,paid_amt,status,decided",
    "members": "member_id,name,age,gender,location",
    "providers": "provider_id,name,specialty,city",
}


def claim_line(claim_id, day="2025-03-01", amount="100", paid="80"):
    return f"{claim_id},1,10,j20,{day},{amount},{paid},paid ,2025-03-21 08:00:00,extra"


class Site:
    """Pipeline directories under one root, seeded with two raw claims, a member and a provider."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.raw = root_dir / "raw"
        self.clean = str(root_dir / "clean")
        self.warehouse = Warehouse(spark, str(root_dir / "warehouse"))
        self.deliver("claims", claim_line(1), claim_line(2, "2025-02-01"))
        self.deliver("members", '1,ula brin,40,f,"Ely, NV"')
        self.deliver("providers", "10,TOR ROOMS,OB-GYN,Ely")

    def deliver(self, dataset, *lines, name="delivery.csv"):
        path = self.raw / dataset / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\r\n".join([HEADERS[dataset], *lines]))
        return path

    def run_cleaning(self):
        return cleaning.clean_raw_zone(self.spark, str(self.raw), self.clean, MONDAY)

    def run_daily(self, run_time=MONDAY, **options):
        delivery = cleaning.csv_delivery(self.spark, str(self.raw))
        return statuses(
            daily.run_daily(self.warehouse, delivery, self.clean, run_time, **options)
        )


def statuses(outcomes):
    return {name: outcome.status for name, outcome in outcomes.items()}
