from marquee.cli import main
from marquee.jobs import find_jobs_in_modules
from marquee.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules([jobs]))
